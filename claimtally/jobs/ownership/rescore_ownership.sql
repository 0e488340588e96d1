-- Every stored credit under the best rule that matches it now.
WITH best AS (
    SELECT o.ownership_id, r.rule_id, r.rule_score
    FROM ownership o
    JOIN ${known_methods} k ON k.folded = lower(rtrim(o.payment_method, ' '))
    JOIN scoring_rules r ON r.category_id = k.category_id AND r.is_settlement = o.is_settlement
    WHERE r.is_active AND (o.payment_amount < r.min_amount OR o.payment_amount > r.max_amount) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY o.ownership_id ORDER BY r.rule_score DESC, r.rule_id) = 1
),
judged AS (
    SELECT o.*, b.rule_id AS best_rule_id, b.rule_score AS best_score,
           CASE WHEN b.rule_id IS NULL THEN 'no_rule'
                WHEN b.rule_id = o.rule_id AND b.rule_score = o.rule_score THEN 'unchanged'
                ELSE 'rescored' END AS status
    FROM ownership o
    LEFT JOIN best b ON b.ownership_id = o.ownership_id
)
SELECT ownership_id, payment_id, user_id, rule_id AS previous_rule_id, rule_score AS previous_rule_score,
       coalesce(best_rule_id, rule_id) AS rule_id, coalesce(best_score, rule_score) AS rule_score,
       process_version + (status = 'rescored')::INT AS process_version, status
FROM judged
