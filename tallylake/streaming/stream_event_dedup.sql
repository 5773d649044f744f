SELECT DISTINCT event_id, received_at, name, user_id, amount
FROM lake_events e
WHERE NOT EXISTS (
    SELECT 1 FROM lake_events earlier
    WHERE earlier.event_id = e.event_id AND earlier.received_at < e.received_at
        AND earlier.received_at >= e.received_at - INTERVAL 24 HOUR
)
