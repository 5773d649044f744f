WITH routed AS (
    SELECT event_id, CAST(received_at + INTERVAL 9 HOUR AS DATE) AS business_day,
        name IN ('item_view', 'cart_add', 'checkout_view', 'purchase') AS sent,
        CAST(received_at AS TIME) >= '01:00' AND CAST(received_at AS TIME) < '01:30' AS down
    FROM lake_events
), stored AS (
    SELECT min(business_day) AS business_day FROM routed WHERE sent AND NOT down GROUP BY event_id
)
SELECT business_day, count(*) AS to_lake,
    count(*) FILTER (sent AND NOT down) AS to_tool,
    count(*) FILTER (sent AND down) AS tool_failed,
    (SELECT count(*) FROM stored WHERE stored.business_day = routed.business_day) AS tool_stored
FROM routed
GROUP BY business_day
