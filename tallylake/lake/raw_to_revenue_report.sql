WITH versions AS (
    SELECT *, 'DUMP' AS op, false AS from_log FROM order_snapshot
    UNION ALL BY NAME
    SELECT *, true AS from_log FROM order_changes
), live AS (
    SELECT * FROM versions
    QUALIFY op <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, from_log DESC, change_seq DESC
    )
), dated AS (
    SELECT CAST(received_at + INTERVAL 9 HOUR AS DATE) AS dt_kst, name, user_id FROM lake_events
), days AS (
    SELECT dt_kst, count(*) AS events, count(*) FILTER (name = 'checkout_view') AS checkout_views
    FROM dated GROUP BY dt_kst
), viewers AS (
    SELECT DISTINCT dt_kst, user_id FROM dated WHERE name = 'checkout_view'
)
SELECT dt_kst, events, checkout_views, count(DISTINCT viewers.user_id) AS viewers,
    count(order_id) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount,
    (SELECT max(updated_at) FROM versions) AS as_of
FROM days
LEFT JOIN viewers USING (dt_kst)
LEFT JOIN live ON live.user_id = viewers.user_id AND status = 'PAID'
GROUP BY dt_kst, events, checkout_views
