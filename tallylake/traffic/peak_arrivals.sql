WITH requests AS (
    SELECT DISTINCT * FROM request_log
), windows AS (
    SELECT label, arrived_at,
        count(*) OVER (
            PARTITION BY label ORDER BY epoch_us(arrived_at)
            RANGE BETWEEN CURRENT ROW AND 9999 FOLLOWING
        ) AS of_label,
        count(*) OVER (
            ORDER BY epoch_us(arrived_at) RANGE BETWEEN CURRENT ROW AND 9999 FOLLOWING
        ) AS of_all
    FROM requests
)
SELECT 'label' AS scope, label, count(*) AS requests, max(of_label) AS peak,
    first(arrived_at ORDER BY of_label DESC, arrived_at) AS peak_start
FROM windows GROUP BY label
UNION ALL
SELECT 'all', NULL, count(*), coalesce(max(of_all), 0),
    first(arrived_at ORDER BY of_all DESC, arrived_at)
FROM windows
