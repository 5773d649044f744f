WITH listed AS (
    SELECT item_id, unnest(discounts) AS link FROM catalog_items
), pairs AS (
    SELECT item_id, link.condition_id AS condition_id, count(*) AS copies
    FROM listed WHERE link.condition_id IS NOT NULL GROUP BY ALL
), earned AS (
    SELECT item_id, condition_id
    FROM catalog_items
    JOIN (VALUES (1, 10000), (2, 30000), (3, 100000), (4, 500000)) AS c (condition_id, minimum)
        ON price >= minimum
)
SELECT item_id, condition_id, coalesce(copies, 1) AS links, copies IS NULL AS inserted
FROM pairs FULL JOIN earned USING (item_id, condition_id)
