-- Payments whose winner in the last batch to claim them is not the agent with the best claim.
WITH last_winners AS (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS n_batches
    FROM ${batch_winners}
    QUALIFY batch_ts = max(batch_ts) OVER (PARTITION BY payment_id)
)
SELECT l.payment_id, l.n_batches, l.batch_ts AS last_batch_ts, l.user_id AS last_user_id,
       l.ptp_id AS last_ptp_id, l.rule_score AS last_rule_score, b.user_id AS best_user_id,
       b.ptp_id AS best_ptp_id, b.rule_score AS best_rule_score
FROM last_winners l
JOIN ${winning_claims} b ON b.payment_id = l.payment_id AND b.user_id <> l.user_id
