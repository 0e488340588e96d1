-- Each promise, payment that keeps it and rule that scores the two, whatever the agent or arrangement.
SELECT w.*, k.category_id, k.priority, k.immediate_credit, k.mapping_active,
       r.rule_id, r.rule_score, r.start_ts, r.end_ts
FROM ${window_pairs} w
JOIN ${known_methods} k ON k.folded = lower(rtrim(w.payment_method, ' '))
JOIN scoring_rules r ON r.category_id = k.category_id AND r.is_settlement = w.is_settlement
WHERE w.amount_ok AND r.is_active
  AND w.amount BETWEEN coalesce(r.min_amount, w.amount) AND coalesce(r.max_amount, w.amount)
