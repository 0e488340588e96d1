-- What the scheduled runs paid, what the recalculation pays, and why the two differ.
WITH scheduled AS (
    SELECT c.payment_id, 1 AS round_no, c.cycle_date, c.cycle_date + INTERVAL '31 hours 30 minutes' AS run_ts,
           c.user_id, c.commissionable_amount, c.base_rate, c.is_debit_order, p.matter_id, p.payment_ts
    FROM ${commission_backfill} c
    JOIN payments p ON p.payment_id = c.payment_id
    WHERE p.loaded_ts <= run_ts
),
flagged AS (
    SELECT *, NOT EXISTS (
               FROM payments e
               WHERE e.matter_id = s.matter_id AND e.payment_ts < s.payment_ts AND e.loaded_ts <= s.run_ts
           ) AS is_first_payment
    FROM scheduled s
),
rated AS (
    SELECT *, base_rate * [1.00, 1.50, 2.25][1 + is_first_payment::INT + is_debit_order::INT] AS exact_rate,
           commissionable_amount::DECIMAL(28, 2) * exact_rate AS earned
    FROM flagged
),
calculations AS MATERIALIZED (
    SELECT payment_id, round_no, cycle_date, run_ts AS calculated_ts, user_id, commissionable_amount,
           is_first_payment, round(exact_rate, 4)::DECIMAL(5, 4) AS final_rate,
           round(if(earned > 2000, 2000, earned), 2)::DECIMAL(18, 2) AS commission
    FROM rated
    UNION ALL
    SELECT payment_id, 2, cycle_date, TIMESTAMP '2025-01-02 07:30:00', user_id, commissionable_amount,
           is_first_payment, final_rate, commission
    FROM ${promises_to_commission}
)
SELECT c.*, b.user_id AS previous_user_id, b.commission AS previous_commission,
       CASE
           WHEN b.payment_id IS NULL THEN 'new'
           WHEN b.user_id <> c.user_id THEN 'owner'
           WHEN b.is_first_payment <> c.is_first_payment THEN 'first_payment'
           WHEN b.commissionable_amount IS DISTINCT FROM c.commissionable_amount THEN 'amount'
           ELSE 'unchanged'
       END AS change_reason
FROM calculations c
LEFT JOIN calculations b ON b.payment_id = c.payment_id AND b.round_no = c.round_no - 1
