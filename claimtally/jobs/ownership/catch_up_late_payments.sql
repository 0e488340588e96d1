-- The changes of merging only the winners of payments loaded since the last catch-up.
WITH winners AS (
    FROM ${winning_claims}
    WHERE payment_id IN (SELECT payment_id FROM payments WHERE loaded_ts > TIMESTAMP '2024-12-01 07:30:00')
)
SELECT ownership_id, payment_id, action_type, winning_ptp_id, previous_user_id, user_id, rule_id,
       rule_score, process_version
FROM ${merge_changes}
