-- Ranges of amounts that no active rule covers, with the promise-keeping payments that fall into them.
WITH kept AS (
    SELECT DISTINCT c.category_id, w.is_settlement, w.payment_id, w.amount
    FROM ${window_pairs} w
    JOIN ${promise_categories} c ON c.ptp_id = w.ptp_id
    WHERE w.amount_ok AND w.is_settlement IS NOT NULL AND w.user_id IS NOT NULL
      AND w.matter_id IN (SELECT matter_id FROM ${eligible_matters})
),
uncovered AS (
    SELECT k.*, max(r.max_amount) FILTER (r.max_amount < k.amount) AS above_amount,
           min(r.min_amount) FILTER (r.min_amount > k.amount) AS below_amount
    FROM kept k
    LEFT JOIN scoring_rules r
      ON r.category_id = k.category_id AND r.is_settlement = k.is_settlement AND r.is_active
    GROUP BY ALL
    HAVING count(r.rule_id) FILTER ((k.amount < r.min_amount OR k.amount > r.max_amount) IS NOT TRUE) = 0
)
SELECT category_id, is_settlement, above_amount, below_amount, count(*) AS n_payments,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM uncovered
GROUP BY ALL
