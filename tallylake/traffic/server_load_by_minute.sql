WITH requests AS (
    SELECT DISTINCT *, epoch_us(arrived_at) AS start,
        CASE WHEN latency_ms >= 0
            AND start + latency_ms * 1000 < epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
            THEN start + CAST(round(latency_ms * 1000) AS BIGINT) END AS stop
    FROM request_log
), minutes AS (
    SELECT *, unnest(range(start - start % 60000000, greatest(stop, start + 1), 60000000)) AS minute
    FROM requests
), pieces AS (
    SELECT *, greatest(start, minute) AS opens,
        least(coalesce(stop, start), minute + 60000000) - opens AS length
    FROM minutes
), met AS (
    SELECT *, (
        SELECT count(*) FROM pieces other
        WHERE other.minute = p.minute AND other.opens <= p.opens AND p.opens < other.stop
    ) AS in_flight
    FROM pieces p
)
SELECT make_timestamp(minute) AS minute_start,
    count(*) FILTER (opens = start) AS requests,
    count(*) FILTER (stop IS NULL) AS unmeasured,
    max(in_flight) AS peak_in_flight,
    CAST(sum(length) AS BIGINT) AS busy_us,
    CAST(coalesce(sum(length) FILTER (outcome = 'timeout'), 0) AS BIGINT) AS wasted_us
FROM met GROUP BY minute
