-- The best claim on each payment within each batch, judged by that batch's own baseline.
SELECT batch_ts, payment_id, matter_id, ptp_id, user_id, rule_id, rule_score, payment_ts AS ownership_ts,
       amount AS payment_amount, payment_method, is_settlement, ${priority_credit} AS has_priority_credit
FROM (SELECT *, loaded_ts AS batch_ts FROM ${scored_pairs})
LEFT JOIN ${payment_baseline} USING (batch_ts, matter_id)
WHERE user_id IS NOT NULL AND matter_id IN (SELECT matter_id FROM ${eligible_matters})
QUALIFY row_number() OVER (
    PARTITION BY batch_ts, payment_id
    ORDER BY has_priority_credit DESC, rule_score DESC, priority, ptp_ts, ptp_id, rule_id
) = 1
