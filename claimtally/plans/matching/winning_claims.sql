-- The best claim on each payment.
SELECT payment_id, matter_id, ptp_id, user_id, rule_id, rule_score, payment_ts AS ownership_ts,
       amount AS payment_amount, payment_method, is_settlement, has_priority_credit
FROM ${ranked_claims}
WHERE place = 1
