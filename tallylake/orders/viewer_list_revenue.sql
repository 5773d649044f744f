WITH versions AS (
    SELECT *, 'DUMP' AS op, false AS from_log FROM order_snapshot
    UNION ALL BY NAME
    SELECT *, true AS from_log FROM order_changes
), live AS (
    SELECT * FROM versions
    QUALIFY op <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, from_log DESC, change_seq DESC
    )
), viewers AS (
    SELECT DISTINCT user_id FROM lake_events
    WHERE dt = DATE '2026-09-16' AND name = 'checkout_view' AND user_id IS NOT NULL
)
SELECT (SELECT count(*) FROM viewers) AS viewers, count(*) AS paid_orders,
    CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM live JOIN viewers USING (user_id)
WHERE status = 'PAID'
