-- Each mapped method with its category and that category's rules.
SELECT m.payment_method, r.rule_id, m.category_id, c.category_name, c.is_debit_order, c.priority,
       c.immediate_credit, r.min_amount, r.max_amount, r.is_settlement, r.rule_score,
       (c.category_id IS NOT NULL AND r.is_active) IS TRUE AS can_score
FROM method_mappings m
LEFT JOIN method_categories c ON c.category_id = m.category_id
LEFT JOIN scoring_rules r ON r.category_id = m.category_id
