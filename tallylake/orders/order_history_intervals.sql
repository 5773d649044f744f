WITH timeline AS (
    SELECT *, 'DUMP' AS op, TIMESTAMP '2026-09-16 15:00:00' AS logged_at FROM order_snapshot
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_changes WHERE logged_at > TIMESTAMP '2026-09-16 15:00:00'
), ended AS (
    SELECT *, lead(logged_at) OVER in_order AS valid_to, lead(op) OVER in_order AS next_op
    FROM timeline
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_seq NULLS FIRST)
)
SELECT order_id,
    CAST(row_number() OVER (PARTITION BY order_id ORDER BY change_seq NULLS FIRST) AS INTEGER)
        AS version_no,
    user_id, status, amount, logged_at AS valid_from, valid_to,
    coalesce(next_op = 'DELETE', false) AS ended_by_delete
FROM ended
WHERE op <> 'DELETE'
