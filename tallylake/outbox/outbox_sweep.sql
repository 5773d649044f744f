SELECT outbox_id, event_type, 'outbox-' || outbox_id AS job_id,
    outbox_id NOT IN (SELECT outbox_id FROM delivery_log WHERE step = 'enqueue') AS newly_queued,
    'ENQUEUED' AS status
FROM event_outbox o
WHERE o.status = 'PENDING' AND created_at < TIMESTAMP '2026-09-17 15:00:00' - INTERVAL 5 MINUTE
ORDER BY outbox_id
LIMIT 100
