SELECT * EXCLUDE (dt), CAST(received_at + INTERVAL 9 HOUR AS DATE) AS dt_kst FROM lake_events
