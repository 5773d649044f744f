WITH requests AS (
    SELECT *, date_trunc('minute', received_at) AS minute_start,
        coalesce(len(event_texts), 0) AS size
    FROM ingest_requests WHERE route = 'gateway'
), counted AS (
    SELECT *, sum(size) OVER (PARTITION BY device_id, minute_start ORDER BY received_at, request_id)
        AS so_far
    FROM requests
)
SELECT request_id, device_id, minute_start,
    CAST(least(so_far, 5) - least(so_far - size, 5) AS BIGINT) AS admitted,
    size - admitted AS refused
FROM counted
