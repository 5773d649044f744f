WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY outbox_id ORDER BY record_seq) AS attempt_no
    FROM (SELECT DISTINCT * FROM delivery_log WHERE step = 'attempt')
), settled AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS accepted
    FROM attempts
    WHERE http_status BETWEEN 200 AND 299 OR http_status BETWEEN 400 AND 499 OR attempt_no = 5
    QUALIFY row_number() OVER (PARTITION BY outbox_id ORDER BY record_seq) = 1
), enqueued AS (
    SELECT outbox_id, arg_min(logged_at, record_seq) AS logged_at
    FROM delivery_log WHERE step = 'enqueue' GROUP BY outbox_id
), merged AS (
    SELECT o.*, coalesce(s.logged_at, e.logged_at) AS changed_at,
        CASE
            WHEN o.status IN ('COMPLETED', 'FAILED') THEN o.status
            WHEN s.accepted THEN 'COMPLETED'
            WHEN NOT s.accepted THEN 'FAILED'
            WHEN o.status = 'PENDING' AND e.logged_at IS NOT NULL THEN 'ENQUEUED'
            ELSE o.status
        END AS new_status
    FROM event_outbox o LEFT JOIN settled s USING (outbox_id) LEFT JOIN enqueued e USING (outbox_id)
)
SELECT outbox_id, status AS old_status, new_status AS status,
    CASE WHEN new_status = merged.status THEN updated_at ELSE changed_at END AS updated_at
FROM merged
