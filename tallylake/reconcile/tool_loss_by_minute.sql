WITH sent AS (
    SELECT event_id, min(received_at) AS first_at, count(*) AS copies,
        event_id NOT IN (SELECT event_id FROM tool_events) AS is_lost
    FROM lake_events
    WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')
    GROUP BY event_id
), minutes AS (
    SELECT date_trunc('minute', first_at) AS minute_start, count(*) AS sent,
        count(*) FILTER (is_lost) AS lost
    FROM sent GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (lost < sent) OVER (ORDER BY minute_start) AS run FROM minutes
)
SELECT minute_start, sent, lost,
    CASE WHEN lost = sent THEN min(minute_start) OVER (PARTITION BY run, lost = sent) END
        AS outage_start
FROM runs
