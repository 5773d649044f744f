WITH known AS (
    SELECT order_id, min(created_at) AS created_at
    FROM (SELECT * FROM order_snapshot UNION ALL BY NAME SELECT * FROM order_changes)
    GROUP BY order_id
), announced AS (
    SELECT aggregate_id AS order_id, count(*) AS times
    FROM event_outbox WHERE event_type = 'OrderPlaced' GROUP BY aggregate_id
)
SELECT order_id,
    CASE
        WHEN known.order_id IS NULL THEN 'no_order'
        WHEN times > 1 THEN 'repeated_event'
        WHEN times IS NULL AND created_at >= TIMESTAMP '2026-09-12 15:00:00' THEN 'no_event'
    END AS issue,
    coalesce(times, 0) AS announcements, created_at
FROM known FULL JOIN announced USING (order_id)
WHERE issue IS NOT NULL
