SELECT outbox_id, CAST(aggregate_id AS VARCHAR) AS message_key,
    '{"code":"' || aggregate_id || '","outboxId":' || outbox_id || '}' AS message_value
FROM event_outbox
