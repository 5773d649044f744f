WITH delivered AS (
    SELECT outbox_id, count(DISTINCT record_seq) AS times, min(logged_at) AS first_delivered_at
    FROM delivery_log WHERE step = 'attempt' AND http_status BETWEEN 200 AND 299
    GROUP BY outbox_id
)
SELECT CAST(coalesce(sum(times), 0) AS BIGINT) AS total_deliveries,
    count(times) AS unique_deliveries,
    count(*) FILTER (times IS NULL) AS undelivered,
    count(*) FILTER (times > 1 AND o.outbox_id IS NOT NULL) AS repeated,
    count(*) FILTER (o.outbox_id IS NULL) AS phantom
FROM event_outbox o FULL JOIN delivered USING (outbox_id)
