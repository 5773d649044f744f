WITH policy (event_type, publishers) AS (
    VALUES
        ('OrderPlaced', ['order-api']),
        ('OrderCancelled', ['order-api', 'job']),
        ('ShipmentReady', ['partner-api'])
)
SELECT outbox_id, event_type, publisher,
    CASE WHEN publishers IS NULL THEN 'unknown_type' ELSE 'not_allowed' END AS violation
FROM event_outbox LEFT JOIN policy USING (event_type)
WHERE NOT coalesce(list_contains(publishers, publisher), false)
