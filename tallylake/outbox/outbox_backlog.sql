SELECT event_type, status, count(*) AS events,
    count(*) FILTER (
        CASE status WHEN 'PENDING' THEN created_at WHEN 'ENQUEUED' THEN updated_at END
            < TIMESTAMP '2026-09-17 14:55:00'
    ) AS overdue,
    count(*) FILTER (
        updated_at >= TIMESTAMP '2026-09-16 15:00:00'
            AND updated_at < TIMESTAMP '2026-09-17 15:00:00'
    ) AS entered_last_day,
    CAST(floor((epoch_us(TIMESTAMP '2026-09-17 15:00:00') - epoch_us(min(created_at))) / 1e6)
        AS BIGINT) AS oldest_age_s
FROM event_outbox
GROUP BY event_type, status
