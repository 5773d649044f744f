WITH versions AS (
    SELECT *, 'DUMP' AS op, false AS from_log FROM order_snapshot
    UNION ALL BY NAME
    SELECT *, true AS from_log FROM order_changes
), live AS (
    SELECT * FROM versions
    QUALIFY op <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC, from_log DESC, change_seq DESC
    )
), polled AS (
    SELECT order_id, user_id, status, amount, created_at, updated_at
    FROM live WHERE updated_at > TIMESTAMP '2026-09-16 15:00:00'
), replica AS (
    SELECT * FROM polled
    UNION ALL
    SELECT * FROM order_snapshot WHERE order_id NOT IN (SELECT order_id FROM polled)
)
SELECT coalesce(r.order_id, l.order_id) AS order_id,
    CASE WHEN l.order_id IS NULL THEN 'ghost' WHEN r.order_id IS NULL THEN 'absent' ELSE 'stale' END
        AS issue,
    r.status AS replica_status, r.amount AS replica_amount,
    l.status AS live_status, l.amount AS live_amount
FROM replica r FULL JOIN live l ON r.order_id = l.order_id
WHERE NOT coalesce(r.user_id = l.user_id AND r.status = l.status AND r.amount = l.amount, false)
