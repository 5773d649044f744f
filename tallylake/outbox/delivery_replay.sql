SELECT outbox_id, min(record_seq) AS record_seq, arg_min(logged_at, record_seq) AS delivered_at,
    2 * count(*) AS times_read
FROM delivery_log
WHERE step = 'attempt' AND http_status BETWEEN 200 AND 299
GROUP BY outbox_id
