WITH RECURSIVE sweeps AS (
    SELECT outbox_id, created_at, CAST(0 AS BIGINT) AS round_no,
        TIMESTAMP '2026-09-17 15:00:00' - INTERVAL 5 MINUTE AS swept_at, false AS taken
    FROM event_outbox WHERE status = 'PENDING'
    UNION ALL
    SELECT outbox_id, created_at, round_no + 1, swept_at + INTERVAL 5 MINUTE,
        created_at < swept_at
            AND row_number() OVER (PARTITION BY created_at < swept_at ORDER BY outbox_id) <= 100
    FROM sweeps WHERE NOT taken
)
SELECT outbox_id, round_no, swept_at,
    (epoch_us(swept_at) - epoch_us(created_at)) // 1000000 AS waited_s
FROM sweeps
WHERE taken
