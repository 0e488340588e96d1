-- Every claim with its rank on its payment.
SELECT payment_id, place AS claim_rank, ptp_id, user_id, rule_id, rule_score, has_priority_credit,
       priority, ptp_ts
FROM ${ranked_claims}
