SELECT dt, name, count(*) AS events, CAST(sum(amount) AS BIGINT) AS amount
FROM lake_events
GROUP BY dt, name
