SELECT date_trunc('hour', received_at) AS hour_start, name, count(*) AS events,
    CAST(sum(amount) AS BIGINT) AS amount
FROM lake_events
GROUP BY hour_start, name
