WITH requests AS (
    SELECT DISTINCT *, epoch_us(arrived_at) + CASE
        WHEN outcome IS DISTINCT FROM 'rejected' AND isfinite(latency_ms) AND latency_ms >= 0
        THEN round(latency_ms * 1000) ELSE 0 END AS stop
    FROM request_log
), grouped AS (
    SELECT r.label, r.attempt_no, count(*) AS retries,
        list_sort(list((epoch_us(r.arrived_at) - e.stop) / 1000)) AS sorted
    FROM requests r JOIN requests e ON e.call_id = r.call_id AND e.attempt_no = r.attempt_no - 1
    WHERE r.attempt_no > 1
    GROUP BY r.label, r.attempt_no
)
SELECT * EXCLUDE (sorted),
    sorted[CAST(floor(10 / 100 * retries) AS BIGINT) + 1] AS p10_ms,
    sorted[CAST(floor(50 / 100 * retries) AS BIGINT) + 1] AS p50_ms,
    sorted[CAST(floor(90 / 100 * retries) AS BIGINT) + 1] AS p90_ms,
    (p90_ms - p10_ms) / nullif(p50_ms, 0) AS spread
FROM grouped
