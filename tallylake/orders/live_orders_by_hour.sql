WITH timeline AS (
    SELECT *, 'DUMP' AS op, TIMESTAMP '2026-09-16 15:00:00' AS logged_at FROM order_snapshot
    UNION ALL BY NAME
    SELECT DISTINCT * FROM order_changes WHERE logged_at > TIMESTAMP '2026-09-16 15:00:00'
), hours AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2026-09-16 15:00:00', TIMESTAMP '2026-09-17 15:00:00', INTERVAL 1 HOUR
    )) AS as_of
), paid AS (
    SELECT as_of, amount FROM hours JOIN timeline ON logged_at <= as_of
    QUALIFY status = 'PAID' AND op <> 'DELETE' AND 1 = row_number() OVER (
        PARTITION BY as_of, order_id ORDER BY change_seq DESC NULLS LAST
    )
), totals AS (
    SELECT as_of, count(amount) AS paid_orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
    FROM hours LEFT JOIN paid USING (as_of)
    GROUP BY as_of
)
SELECT *,
    100 * CAST(first(amount) OVER (ORDER BY as_of) - amount AS DOUBLE) / nullif(amount, 0)
        AS snapshot_error_pct
FROM totals
