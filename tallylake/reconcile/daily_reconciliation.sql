WITH lake AS (
    SELECT CAST(received_at + INTERVAL 9 HOUR AS DATE) AS business_day, name, count(*) AS in_lake
    FROM lake_events
    WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT count(*) FROM tool_events t WHERE t.name = lake.name AND event_day = business_day
    ) AS in_tool
    FROM lake
)
SELECT *, in_lake - in_tool AS missing,
    CAST(sum(greatest(in_lake - in_tool, 0)) OVER (PARTITION BY business_day) AS BIGINT)
        AS day_missing
FROM compared
