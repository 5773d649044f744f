WITH requests AS (
    SELECT DISTINCT * FROM request_log
), calls AS (
    SELECT label, call_id, count(*) AS requests,
        count(*) FILTER (outcome = 'rejected') AS rejected,
        count(*) FILTER (outcome = 'timeout') AS timed_out,
        (epoch_us(first(arrived_at ORDER BY attempt_no) FILTER (outcome = 'ok'))
            - epoch_us(min(arrived_at))) / 1000
            + first(if(isfinite(latency_ms), latency_ms, 0) ORDER BY attempt_no)
                FILTER (outcome = 'ok') AS took
    FROM requests GROUP BY label, call_id
), grouped AS (
    SELECT label, CAST(sum(requests) AS BIGINT) AS requests,
        CAST(sum(rejected) AS BIGINT) AS rejected, CAST(sum(timed_out) AS BIGINT) AS timed_out,
        count(took) AS succeeded, count(*) - count(took) AS gave_up,
        list(took ORDER BY took) FILTER (took IS NOT NULL) AS sorted
    FROM calls GROUP BY label
), bursts AS (
    SELECT label, count(*) OVER (
        PARTITION BY label ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN CURRENT ROW AND 9999 FOLLOWING
    ) AS size
    FROM requests WHERE attempt_no > 1
)
SELECT * EXCLUDE (sorted),
    coalesce(sorted[CAST(floor(50 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p50_ms,
    coalesce(sorted[CAST(floor(99 / 100 * len(sorted)) AS BIGINT) + 1], 0) AS p99_ms,
    (SELECT coalesce(max(size), 0) FROM bursts b WHERE b.label IS NOT DISTINCT FROM grouped.label)
        AS retry_peak
FROM grouped
