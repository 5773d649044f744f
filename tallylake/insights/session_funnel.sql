WITH timed AS (
    SELECT session_id, name, received_at, coalesce(occurred_at, received_at) AS happened
    FROM lake_events WHERE session_id IS NOT NULL
), views AS (
    SELECT session_id, min(happened) FILTER (name = 'item_view') AS happened,
        CAST(min(received_at) + INTERVAL 9 HOUR AS DATE) AS business_day
    FROM timed GROUP BY session_id
), carts AS (
    SELECT session_id, min(e.happened) AS happened
    FROM views JOIN timed e USING (session_id)
    WHERE name = 'cart_add' AND e.happened >= views.happened GROUP BY session_id
), checkouts AS (
    SELECT session_id, min(e.happened) AS happened
    FROM carts JOIN timed e USING (session_id)
    WHERE name = 'checkout_view' AND e.happened >= carts.happened GROUP BY session_id
), purchases AS (
    SELECT session_id, min(e.happened) AS happened
    FROM checkouts JOIN timed e USING (session_id)
    WHERE name = 'purchase' AND e.happened >= checkouts.happened GROUP BY session_id
)
SELECT business_day, count(*) AS viewed, count(carts.happened) AS carted,
    count(checkouts.happened) AS checked_out, count(purchases.happened) AS purchased,
    purchased / viewed AS conversion
FROM views
LEFT JOIN carts USING (session_id)
LEFT JOIN checkouts USING (session_id)
LEFT JOIN purchases USING (session_id)
WHERE views.happened IS NOT NULL
GROUP BY business_day
