WITH counts AS (
    SELECT dt, name, count(*) AS events,
        name IN ('item_view', 'cart_add', 'checkout_view', 'purchase') AS in_funnel
    FROM lake_events GROUP BY dt, name
)
SELECT *, events / sum(events) OVER same_day AS day_share,
    sum(if(in_funnel, 0, events)) OVER same_day / sum(events) OVER same_day AS day_saved_share
FROM counts
WINDOW same_day AS (PARTITION BY dt)
