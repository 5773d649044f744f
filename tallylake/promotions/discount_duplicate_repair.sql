WITH listed AS (
    SELECT item_id, unnest(discounts) AS link FROM catalog_items
), pairs AS (
    SELECT item_id, link.condition_id AS condition_id, count(*) AS copies
    FROM listed WHERE link.condition_id IS NOT NULL GROUP BY ALL
)
SELECT condition_id, CAST(sum(copies) AS BIGINT) AS links, count(*) AS kept,
    links - kept AS duplicates, count(*) FILTER (copies > 1) AS items_affected,
    max(copies) AS most_copies
FROM pairs
GROUP BY condition_id
