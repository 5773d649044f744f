WITH RECURSIVE arrivals AS (
    SELECT request_id, received_at, len(event_texts) AS size, row_number() OVER in_order AS place,
        sum(len(event_texts)) OVER in_order - len(event_texts) AS sent_before
    FROM ingest_requests
    WHERE route = 'collector' AND len(event_texts) > 0
    WINDOW in_order AS (ORDER BY received_at, request_id)
), possible AS (
    SELECT a.place, max(b.place) + 1 AS next_place, a.request_id AS first_request_id,
        a.received_at AS opened_at, max(b.received_at) AS last_at, count(*) AS requests,
        CAST(sum(b.size) AS BIGINT) AS entries,
        CAST(sum(CASE WHEN date_trunc('hour', b.received_at) > date_trunc('hour', a.received_at)
            THEN b.size ELSE 0 END) AS BIGINT) AS misfiled
    FROM arrivals a
    JOIN arrivals b ON b.received_at >= a.received_at
        AND b.received_at < a.received_at + INTERVAL 10 SECOND
        AND b.sent_before - a.sent_before BETWEEN 0 AND 999
    GROUP BY a.place, a.request_id, a.received_at
), batches AS (
    SELECT * FROM possible WHERE place = 1
    UNION ALL
    SELECT possible.* FROM batches JOIN possible ON possible.place = batches.next_place
)
SELECT first_request_id, opened_at,
    CASE WHEN entries >= 1000 THEN last_at ELSE opened_at + INTERVAL 10 SECOND END AS closed_at,
    CASE WHEN entries >= 1000 THEN 'size' ELSE 'age' END AS cause,
    requests, entries, misfiled
FROM batches
