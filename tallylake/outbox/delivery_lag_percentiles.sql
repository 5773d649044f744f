WITH delivered AS (
    SELECT outbox_id, count(DISTINCT record_seq) AS times, min(logged_at) AS first_delivered_at
    FROM delivery_log WHERE step = 'attempt' AND http_status BETWEEN 200 AND 299
    GROUP BY outbox_id
), lags AS (
    SELECT CAST(created_at + INTERVAL 9 HOUR AS DATE) AS business_day, event_type,
        epoch_us(first_delivered_at) - epoch_us(created_at) AS lag
    FROM event_outbox LEFT JOIN delivered USING (outbox_id)
), grouped AS (
    SELECT business_day, event_type, count(lag) AS delivered, count(*) - count(lag) AS undelivered,
        list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS sorted
    FROM lags GROUP BY business_day, event_type
)
SELECT * EXCLUDE (sorted),
    coalesce(sorted[CAST(floor(50 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p50_us,
    coalesce(sorted[CAST(floor(95 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p95_us,
    coalesce(sorted[CAST(floor(99 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p99_us,
    coalesce(sorted[-1], 0) AS worst_us
FROM grouped
