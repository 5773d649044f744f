SELECT a.user_id, count(DISTINCT a.order_id) AS orders, count(b.order_id) AS shrinking_pairs
FROM order_snapshot a
LEFT JOIN order_snapshot b
    ON a.user_id = b.user_id AND a.order_id < b.order_id AND a.amount > b.amount
GROUP BY a.user_id
