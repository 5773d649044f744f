WITH requests AS (
    SELECT DISTINCT *, epoch_us(arrived_at) + CASE
        WHEN outcome IS DISTINCT FROM 'rejected' AND isfinite(latency_ms) AND latency_ms >= 0
        THEN round(latency_ms * 1000) ELSE 0 END AS stop
    FROM request_log
), calls AS (
    SELECT call_id, min(arrived_at) AS began_at, epoch_us(began_at) AS start, max(stop) AS stop,
        count(*) FILTER (outcome = 'ok') AS answered, count(*) AS requests,
        count(*) FILTER (outcome = 'rejected') AS rejected,
        count(*) FILTER (outcome = 'timeout') AS timed_out
    FROM requests GROUP BY call_id HAVING rejected + timed_out > 0
), marked AS (
    SELECT *, coalesce(start > max(stop) OVER (
        ORDER BY start, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (ORDER BY start, call_id) AS episode FROM marked
), windows AS (
    SELECT *, count(*) OVER (
        PARTITION BY episode ORDER BY start RANGE BETWEEN CURRENT ROW AND 9999 FOLLOWING
    ) AS starting
    FROM numbered
)
SELECT min(began_at) AS started_at, (max(stop) - min(start)) / 1000 AS settled_ms,
    count(*) AS calls, count(*) FILTER (answered = 0) AS gave_up,
    CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(rejected) AS BIGINT) AS rejected,
    CAST(sum(timed_out) AS BIGINT) AS timed_out, max(starting) AS start_peak
FROM windows GROUP BY episode HAVING count(*) >= 2
