SELECT * FROM event_outbox
WHERE NOT (status = 'COMPLETED' AND updated_at < TIMESTAMP '2026-09-14 15:00:00')
