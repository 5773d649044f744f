WITH profiles AS (
    SELECT user_id, count(*) AS events, CAST(sum(amount) AS BIGINT) AS amount,
        count(DISTINCT session_id) AS sessions, avg(duration_ms) AS dwell
    FROM lake_events GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, user_id NULLS LAST) AS INTEGER)
    AS place, *
FROM profiles
QUALIFY place <= 50
