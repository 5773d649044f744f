SELECT queue_name, event_type, count(DISTINCT outbox_id) AS outbox_rows,
    count(*) OVER (PARTITION BY queue_name) AS types_on_queue, types_on_queue > 1 AS shared
FROM delivery_log JOIN event_outbox USING (outbox_id)
WHERE step = 'enqueue'
GROUP BY queue_name, event_type
