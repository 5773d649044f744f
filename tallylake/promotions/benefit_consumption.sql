SELECT benefit_id, name, budget,
    CAST(coalesce(sum(discount) FILTER (refunded = 0), 0) AS BIGINT) AS consumed
FROM benefits LEFT JOIN payments USING (benefit_id)
GROUP BY ALL
