-- Every claim, with its score and priority credit.
SELECT ptp_id, payment_id, rule_id, matter_id, user_id, ptp_ts, payment_ts, amount, payment_method,
       is_settlement, category_id, priority, immediate_credit, rule_score, previous_amount,
       has_priority_credit
FROM ${ranked_claims}
