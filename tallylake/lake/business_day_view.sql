SELECT event_id, name, user_id, amount, received_at, dt
FROM lake_events
WHERE dt BETWEEN DATE '2026-09-15' AND DATE '2026-09-17'
    AND CAST(received_at + INTERVAL 9 HOUR AS DATE) = DATE '2026-09-16'
