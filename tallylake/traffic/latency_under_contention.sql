WITH requests AS (
    SELECT DISTINCT *, epoch_us(arrived_at) AS start,
        CASE WHEN isfinite(latency_ms) AND latency_ms >= 0 THEN round(latency_ms * 1000) END AS work
    FROM request_log WHERE outcome IS DISTINCT FROM 'rejected'
), light AS (
    SELECT label, latency_ms, EXISTS (
        SELECT 1 FROM requests heavy
        WHERE heavy.label = 'report.export'
            AND heavy.start <= r.start AND r.start < heavy.start + heavy.work
    ) AS shared
    FROM requests r WHERE label IS DISTINCT FROM 'report.export'
), grouped AS (
    SELECT label, shared, count(*) FILTER (isfinite(latency_ms)) AS measured,
        list(latency_ms ORDER BY latency_ms) FILTER (isfinite(latency_ms)) AS sorted
    FROM light GROUP BY label, shared
)
SELECT * EXCLUDE (sorted),
    coalesce(sorted[CAST(floor(50 / 100 * measured) AS BIGINT) + 1], 0) AS p50,
    coalesce(sorted[CAST(floor(95 / 100 * measured) AS BIGINT) + 1], 0) AS p95,
    coalesce(sorted[-1], 0) AS worst
FROM grouped
