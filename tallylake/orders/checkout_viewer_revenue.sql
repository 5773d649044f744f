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
    SELECT DISTINCT dt, user_id FROM lake_events WHERE name = 'checkout_view'
)
SELECT dt, count(DISTINCT viewers.user_id) AS viewers, count(order_id) AS paid_orders,
    CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
    (SELECT max(updated_at) FROM versions) AS as_of
FROM (SELECT DISTINCT dt FROM lake_events)
LEFT JOIN viewers USING (dt)
LEFT JOIN live ON live.user_id = viewers.user_id AND status = 'PAID'
GROUP BY dt
