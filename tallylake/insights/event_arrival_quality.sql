WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) - 1 AS further,
        CASE
            WHEN occurred_at IS NULL THEN 'no_clock'
            WHEN occurred_at > received_at + INTERVAL 5 MINUTE THEN 'ahead'
            WHEN occurred_at < received_at - INTERVAL 24 HOUR THEN 'very_late'
            WHEN occurred_at < received_at - INTERVAL 5 MINUTE THEN 'late'
            ELSE 'on_time'
        END AS kind
    FROM lake_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT CAST(received_at + INTERVAL 9 HOUR AS DATE) AS business_day, device, count(*) AS events,
    CAST(sum(further) AS BIGINT) AS repeats,
    count(*) FILTER (kind = 'on_time') AS on_time,
    count(*) FILTER (kind = 'late') AS late,
    count(*) FILTER (kind = 'very_late') AS very_late,
    count(*) FILTER (kind = 'ahead') AS ahead,
    count(*) FILTER (kind = 'no_clock') AS no_clock
FROM firsts
GROUP BY business_day, device
