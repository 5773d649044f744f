SELECT order_id, status, o.amount, event_id, session_id, device, referrer, received_at AS viewed_at
FROM order_snapshot o
LEFT JOIN (SELECT * FROM lake_events WHERE name = 'checkout_view') v
    ON v.user_id = o.user_id AND received_at BETWEEN created_at - INTERVAL 30 MINUTE AND created_at
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, event_id DESC) = 1
