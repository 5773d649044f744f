SELECT dt, business_day, CAST(business_day - dt AS INTEGER) AS days_apart, count(*) AS events
FROM (SELECT dt, CAST(received_at + INTERVAL 9 HOUR AS DATE) AS business_day FROM lake_events)
WHERE dt <> business_day
GROUP BY ALL
