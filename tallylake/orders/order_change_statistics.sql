WITH records AS (
    SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY change_seq) AS status_before
    FROM (SELECT *, count(*) AS copies FROM order_changes GROUP BY ALL)
)
SELECT order_id, count(*) AS changes, CAST(sum(copies - 1) AS BIGINT) AS replayed_rows,
    count(*) FILTER (op = 'INSERT') AS inserts,
    count(*) FILTER (op = 'UPDATE') AS updates,
    count(*) FILTER (op = 'DELETE') AS deletes,
    count(*) FILTER (status <> status_before) AS status_flips,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM records
GROUP BY order_id
