-- Payments that repeat an earlier-loaded one in matter, client, time and amount.
SELECT payment_id,
       first_value(payment_id) OVER (postings ORDER BY loaded_ts, payment_id) AS original_payment_id,
       matter_id, amount, owner_user_id, count(*) OVER postings AS n_postings,
       owner_user_id IS NOT NULL AND count(owner_user_id) OVER postings > 1 AS stamped_twice
FROM payments
WHERE matter_id IS NOT NULL AND payment_ts IS NOT NULL AND amount IS NOT NULL
WINDOW postings AS (PARTITION BY matter_id, client_id, payment_ts, amount)
QUALIFY payment_id <> original_payment_id
