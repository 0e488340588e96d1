-- Claimed payments and promises under other windows and tolerances.
WITH settings AS (
    SELECT window_days, unnest([50, 80, 100]) AS min_percent
    FROM (SELECT unnest([7, 14, 30, 45, 60]) AS window_days)
),
claims AS (
    SELECT s.*, q.ptp_id, p.payment_id, p.amount
    FROM promises q
    JOIN ${eligible_matters} e ON e.matter_id = q.matter_id
    JOIN payments p ON p.matter_id = q.matter_id AND p.payment_ts >= q.ptp_ts
    JOIN ${promise_categories} c ON c.ptp_id = q.ptp_id
    JOIN scoring_rules r ON r.category_id = c.category_id AND r.is_settlement = q.is_settlement
    JOIN settings s
      ON p.payment_ts <= q.ptp_ts + to_days(s.window_days)
     AND 100 * p.amount::DECIMAL(28, 2)
         >= s.min_percent * least(q.first_payment, q.monthly_amount)::DECIMAL(28, 2)
    WHERE q.user_id IS NOT NULL AND r.is_active
      AND p.amount BETWEEN coalesce(r.min_amount, p.amount) AND coalesce(r.max_amount, p.amount)
),
by_payment AS (
    SELECT window_days, min_percent, count(*) AS n_payments, sum(amount) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (ptp_id) FROM claims)
    GROUP BY ALL
),
by_promise AS (
    SELECT window_days, min_percent, count(DISTINCT ptp_id) AS n_promises FROM claims GROUP BY ALL
)
SELECT window_days, min_percent, coalesce(n_payments, 0) AS n_payments,
       coalesce(n_promises, 0) AS n_promises, coalesce(amount, 0)::DECIMAL(28, 2) AS claimed_amount
FROM settings
LEFT JOIN by_payment USING (window_days, min_percent)
LEFT JOIN by_promise USING (window_days, min_percent)
