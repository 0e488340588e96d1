-- The history rows of merging the batches one after the other.
SELECT (SELECT coalesce(max(history_id), 0) FROM ownership_history)
           + row_number() OVER (ORDER BY batch_ts, payment_id, ownership_id) AS history_id,
       ownership_id, if(previous_user_id IS NULL, 'INSERT', 'UPDATE') AS action_type, previous_user_id,
       user_id AS new_user_id, previous_rule_score, rule_score AS new_rule_score,
       ${change_reason} AS reason, user_id AS modified_by, TIMESTAMP '2025-01-01 07:30:00' AS modified_ts,
       batch_ts, payment_id, process_version
FROM ${batch_changes}
