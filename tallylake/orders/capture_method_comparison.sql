WITH versions AS (
    SELECT *, 'DUMP' AS op, false AS from_log FROM order_snapshot
    UNION ALL BY NAME
    SELECT *, true AS from_log FROM order_changes
), live AS (
    SELECT * FROM versions
    QUALIFY op <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, from_log DESC, change_seq DESC
    )
), captured AS (
    SELECT 'full_dump' AS method, order_id, op FROM live
    UNION ALL
    SELECT 'poll', order_id, op FROM live WHERE updated_at > TIMESTAMP '2026-09-16 15:00:00'
    UNION ALL
    SELECT 'change_log', order_id, op FROM (SELECT DISTINCT * FROM order_changes)
    WHERE logged_at > TIMESTAMP '2026-09-16 15:00:00'
)
SELECT method, count(order_id) AS rows_captured, count(DISTINCT order_id) AS orders_seen,
    count(*) FILTER (op = 'DELETE') AS deletes_seen,
    rows_captured - orders_seen AS intermediate_states
FROM (VALUES ('full_dump'), ('poll'), ('change_log')) AS methods (method)
LEFT JOIN captured USING (method)
GROUP BY method
