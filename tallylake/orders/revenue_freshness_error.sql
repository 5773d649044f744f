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
), stale AS (
    SELECT amount FROM order_snapshot JOIN viewers USING (user_id) WHERE status = 'PAID'
), fresh AS (
    SELECT amount FROM live JOIN viewers USING (user_id) WHERE status = 'PAID'
), answers AS (
    SELECT (SELECT count(*) FROM viewers) AS viewers,
        (SELECT count(*) FROM stale) AS stale_orders,
        (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) FROM stale) AS stale_amount,
        (SELECT count(*) FROM fresh) AS fresh_orders,
        (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) FROM fresh) AS fresh_amount
)
SELECT *, stale_amount - fresh_amount AS gap,
    100 * CAST(gap AS DOUBLE) / nullif(fresh_amount, 0) AS error_pct
FROM answers
