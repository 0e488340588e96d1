-- The commission on every stamped payment whose credited method is known.
WITH rated AS (
    SELECT p.payment_id, p.owner_user_id AS user_id, p.client_id, p.payment_ts, p.amount AS payment_amount,
           p.commissionable_amount, r.rate AS base_rate, f.is_first_payment, o.is_debit_order,
           CASE WHEN r.n_valid_rates > 0 THEN 1.5::DECIMAL(5, 2) END AS multiplier,
           r.rate * [1.00, 1.50, 2.25][1 + f.is_first_payment::INT + o.is_debit_order::INT] AS exact_rate
    FROM payments p
    JOIN ${deciding_ownership} o ON o.payment_id = p.payment_id
    JOIN ${first_payment_flag} f ON f.payment_id = p.payment_id
    JOIN ${rate_as_of} r ON r.payment_id = p.payment_id
    WHERE p.owner_user_id IS NOT NULL AND p.payment_ts IS NOT NULL AND o.is_debit_order IS NOT NULL
)
SELECT * EXCLUDE (multiplier, exact_rate, earned),
       multiplier AS activation_multiplier, multiplier AS debit_order_multiplier,
       round(exact_rate, 4)::DECIMAL(5, 4) AS final_rate,
       round(if(earned > 2000, 2000, earned), 2)::DECIMAL(18, 2) AS commission,
       TIMESTAMP '2025-01-01 07:30:00' AS calculated_ts, payment_ts::DATE AS cycle_date
FROM (SELECT *, commissionable_amount::DECIMAL(28, 2) * exact_rate AS earned FROM rated)
