-- Ownership after the batches have been merged one after the other.
SELECT * EXCLUDE (batch_ts, has_priority_credit, previous_user_id, previous_rule_score)
FROM (FROM ownership UNION ALL BY NAME FROM ${batch_changes})
QUALIFY process_version = max(process_version) OVER (PARTITION BY ownership_id)
