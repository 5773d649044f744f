SELECT DATE '2026-09-16' AS dt, 'checkout_view' AS name, count(*) AS events
FROM lake_events e
WHERE e.dt = DATE '2026-09-16' AND e.name = 'checkout_view'
