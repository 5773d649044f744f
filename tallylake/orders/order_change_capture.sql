SELECT DISTINCT change_seq, order_id, user_id, status, amount, created_at, updated_at,
    op = 'DELETE' AS deleted
FROM order_changes
