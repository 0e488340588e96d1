-- The history rows of merging all promises as one batch.
WITH winners AS ${winning_claims}
SELECT (SELECT coalesce(max(history_id), 0) FROM ownership_history)
           + row_number() OVER (ORDER BY payment_id, ownership_id) AS history_id,
       ownership_id, action_type, previous_user_id, user_id AS new_user_id, previous_rule_score,
       rule_score AS new_rule_score, ${change_reason} AS reason, user_id AS modified_by,
       TIMESTAMP '2025-01-01 07:30:00' AS modified_ts
FROM ${merge_changes}
