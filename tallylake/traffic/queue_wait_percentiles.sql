WITH attempts AS (
    SELECT DISTINCT w.*,
        CASE WHEN started_at >= arrived_at THEN epoch_us(started_at) - epoch_us(arrived_at) END
            AS waited,
        CASE WHEN finished_at >= started_at THEN epoch_us(finished_at) - epoch_us(started_at) END
            AS worked
    FROM server_work w LEFT JOIN request_log r USING (call_id, attempt_no)
), grouped AS (
    SELECT server_id, count(*) AS attempts, count(waited) AS measured,
        list(waited / 1000 ORDER BY waited) FILTER (waited IS NOT NULL) AS sorted,
        sum(waited) FILTER (worked IS NOT NULL) / nullif(sum(waited + worked), 0) AS queue_share
    FROM attempts GROUP BY server_id
)
SELECT server_id, attempts, measured,
    coalesce(sorted[CAST(floor(50 / 100 * measured) AS BIGINT) + 1], 0) AS p50_ms,
    coalesce(sorted[CAST(floor(99 / 100 * measured) AS BIGINT) + 1], 0) AS p99_ms,
    coalesce(sorted[-1], 0) AS worst_ms,
    queue_share
FROM grouped
