WITH sent AS (
    SELECT event_id, min(received_at) AS first_at, count(*) AS copies,
        event_id NOT IN (SELECT event_id FROM tool_events) AS is_lost
    FROM lake_events
    WHERE name IN ('item_view', 'cart_add', 'checkout_view', 'purchase')
    GROUP BY event_id
), held AS (
    SELECT event_id, min(event_day) AS tool_day, count(*) AS copies FROM tool_events GROUP BY ALL
), compared AS (
    SELECT event_id, coalesce(sent.copies, 0) AS lake_rows, coalesce(held.copies, 0) AS tool_rows,
        CAST(first_at + INTERVAL 9 HOUR AS DATE) AS lake_day, tool_day
    FROM sent FULL JOIN held USING (event_id)
)
SELECT event_id,
    CASE
        WHEN tool_rows = 0 THEN 'missing_in_tool'
        WHEN lake_rows = 0 THEN 'tool_only'
        WHEN tool_rows > 1 THEN 'repeated_in_tool'
        WHEN lake_day <> tool_day THEN 'other_day'
    END AS issue,
    lake_rows, tool_rows, lake_day, tool_day
FROM compared
WHERE issue IS NOT NULL
