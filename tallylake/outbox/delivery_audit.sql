WITH delivered AS (
    SELECT outbox_id, count(DISTINCT record_seq) AS times, min(logged_at) AS first_delivered_at
    FROM delivery_log WHERE step = 'attempt' AND http_status BETWEEN 200 AND 299
    GROUP BY outbox_id
)
SELECT outbox_id, event_type, status AS stored_status, coalesce(times, 0) AS deliveries,
    CASE
        WHEN o.outbox_id IS NULL THEN 'phantom'
        WHEN times IS NULL THEN 'undelivered'
        WHEN times = 1 THEN 'once'
        ELSE 'repeated'
    END AS verdict,
    first_delivered_at
FROM event_outbox o FULL JOIN delivered USING (outbox_id)
