-- Whether each payment is its matter's first.
SELECT payment_id, matter_id, payment_ts, (first_payment_ts < payment_ts) IS NOT TRUE AS is_first_payment,
       first_payment_ts
FROM (
    SELECT *, min(payment_ts) FILTER (matter_id IS NOT NULL) OVER (PARTITION BY matter_id) AS first_payment_ts
    FROM payments
)
