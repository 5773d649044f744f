WITH spent AS (
    SELECT *, sum(discount) OVER in_order AS so_far,
        sum(discount) OVER (PARTITION BY benefit_id) AS in_all,
        count(*) OVER (PARTITION BY benefit_id) - row_number() OVER in_order AS later_payments
    FROM payments WHERE refunded = 0
    WINDOW in_order AS (PARTITION BY benefit_id ORDER BY paid_at, payment_id)
)
SELECT benefit_id, budget, payment_id, paid_at AS exhausted_at, later_payments,
    CAST(in_all - budget AS BIGINT) AS overspend
FROM spent JOIN benefits USING (benefit_id)
WHERE so_far >= budget
QUALIFY row_number() OVER (PARTITION BY benefit_id ORDER BY paid_at, payment_id) = 1
