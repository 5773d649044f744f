WITH requests AS (
    SELECT DISTINCT * FROM request_log
), grouped AS (
    SELECT label, count(*) AS requests, count(*) FILTER (outcome = 'ok') AS succeeded,
        count(*) FILTER (isfinite(latency_ms)) AS measured,
        list(latency_ms ORDER BY latency_ms) FILTER (isfinite(latency_ms)) AS sorted
    FROM requests GROUP BY label
)
SELECT * EXCLUDE (sorted),
    coalesce(sorted[CAST(floor(50 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p50,
    coalesce(sorted[CAST(floor(95 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p95,
    coalesce(sorted[CAST(floor(99 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p99,
    coalesce(sorted[CAST(floor(99.9e0 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p999,
    coalesce(sorted[-1], 0) AS worst
FROM grouped
