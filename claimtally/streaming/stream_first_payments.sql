-- Each matter's first, latest and largest payment.
SELECT matter_id, min(payment_id) FILTER (place = 1) AS first_payment_id, min(payment_ts) AS first_payment_ts,
       count(*) FILTER (place = 1) AS n_first, max(payment_ts) AS last_payment_ts, count(*) AS n_payments,
       max(amount) AS largest_amount
FROM (
    SELECT *, rank() OVER (PARTITION BY matter_id ORDER BY payment_ts) AS place
    FROM payments
    WHERE matter_id IS NOT NULL AND payment_ts IS NOT NULL
)
GROUP BY matter_id
