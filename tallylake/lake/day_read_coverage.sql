WITH filed AS (
    SELECT CAST(abs(CAST(received_at + INTERVAL 9 HOUR AS DATE) - dt) AS INTEGER) AS away
    FROM lake_events
)
SELECT neighbours, 2 * neighbours + 1 AS folders_read,
    (SELECT count(*) FROM filed WHERE away <= neighbours) AS events_found,
    (SELECT count(*) FROM filed WHERE away > neighbours) AS events_missed
FROM (SELECT DISTINCT away AS neighbours FROM filed)
