SELECT DISTINCT event_id, received_at, name
FROM lake_events e
WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')
    AND NOT EXISTS (
        SELECT 1 FROM tool_events t
        WHERE t.event_id = e.event_id
            AND logged_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
    )
