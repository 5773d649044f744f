SELECT business_day,
    count(*) FILTER (folder = business_day) AS narrow_events,
    count(*) FILTER (abs(folder - business_day) <= 1) AS wide_events,
    wide_events - narrow_events AS missed,
    missed / wide_events AS missed_share
FROM (
    SELECT CAST(received_at AS DATE) AS folder,
        CAST(received_at + INTERVAL 9 HOUR AS DATE) AS business_day
    FROM lake_events
)
GROUP BY business_day
