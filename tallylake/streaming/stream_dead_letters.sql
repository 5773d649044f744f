WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY outbox_id ORDER BY record_seq) AS attempt_no
    FROM (SELECT DISTINCT * FROM delivery_log WHERE step = 'attempt')
), settled AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 299, false) AS accepted
    FROM attempts
    WHERE http_status BETWEEN 200 AND 299 OR http_status BETWEEN 400 AND 499 OR attempt_no = 5
    QUALIFY row_number() OVER (PARTITION BY outbox_id ORDER BY record_seq) = 1
)
SELECT outbox_id,
    CASE WHEN http_status BETWEEN 400 AND 499 THEN 'refused' ELSE 'exhausted' END AS cause,
    CAST(attempt_no AS INTEGER) AS attempts, http_status, logged_at AS failed_at,
    EXISTS (
        SELECT 1 FROM attempts later
        WHERE later.outbox_id = settled.outbox_id AND later.record_seq > settled.record_seq
            AND later.http_status BETWEEN 200 AND 299
    ) AS delivered_later
FROM settled
WHERE NOT accepted
