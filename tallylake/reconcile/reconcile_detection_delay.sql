WITH sent AS (
    SELECT event_id, min(received_at) AS first_at, count(*) AS copies,
        event_id NOT IN (SELECT event_id FROM tool_events) AS is_lost
    FROM lake_events
    WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')
    GROUP BY event_id
), days AS (
    SELECT CAST(first_at + INTERVAL 9 HOUR AS DATE) AS business_day,
        count(*) FILTER (is_lost) AS lost
    FROM sent GROUP BY ALL
), scheduled AS (
    SELECT *, business_day - (SELECT min(business_day) FROM days) AS day_no,
        unnest([1, 7, 30]) AS every_days
    FROM days WHERE lost > 0
)
SELECT business_day, every_days, lost,
    CAST((day_no // every_days + 1) * every_days - day_no AS INTEGER) AS delay_days,
    business_day + delay_days AS detected_on, lost * delay_days AS exposure
FROM scheduled
