WITH spans AS (
    SELECT DISTINCT w.*, epoch_us(started_at) AS start,
        coalesce(finished_at < started_at, true) AS is_unmeasured,
        epoch_us(greatest(started_at, finished_at)) AS stop, r.outcome
    FROM server_work w LEFT JOIN request_log r USING (call_id, attempt_no)
    WHERE started_at IS NOT NULL
), minutes AS (
    SELECT *, unnest(range(start - start % 60000000, greatest(stop, start + 1), 60000000)) AS minute
    FROM spans
), pieces AS (
    SELECT *, greatest(start, minute) AS opens, least(stop, minute + 60000000) - opens AS length
    FROM minutes
), met AS (
    SELECT *, (
        SELECT count(*) FROM pieces other
        WHERE other.server_id = p.server_id AND other.workers = p.workers
            AND other.minute = p.minute AND other.opens <= p.opens AND p.opens < other.stop
    ) AS busy
    FROM pieces p
)
SELECT server_id, workers, make_timestamp(minute) AS minute_start,
    count(*) FILTER (opens = start) AS started,
    count(*) FILTER (is_unmeasured) AS unmeasured,
    max(busy) AS peak_busy,
    CAST(sum(length) AS BIGINT) AS busy_us,
    CAST(coalesce(sum(length) FILTER (outcome = 'timeout'), 0) AS BIGINT) AS wasted_us,
    busy_us / nullif(CAST(workers AS BIGINT) * 60000000, 0) AS utilisation
FROM met GROUP BY server_id, workers, minute
