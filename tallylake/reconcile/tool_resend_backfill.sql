SELECT event_id, name, event_day, false AS resent
FROM tool_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY logged_at, event_day, name) = 1
UNION ALL
SELECT event_id, arg_min(name, received_at), CAST(min(received_at) + INTERVAL 9 HOUR AS DATE), true
FROM lake_events
WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')
    AND event_id NOT IN (SELECT event_id FROM tool_events)
GROUP BY event_id
