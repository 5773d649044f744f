SELECT user_id,
    CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, order_id DESC) AS INTEGER)
        AS place,
    order_id, status, amount, created_at
FROM order_snapshot
QUALIFY place <= 20
