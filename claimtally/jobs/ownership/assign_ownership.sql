-- Ownership after all promises have been merged as one batch.
WITH winners AS ${winning_claims},
changes AS ${merge_changes}
SELECT * FROM ownership WHERE ownership_id NOT IN (SELECT ownership_id FROM changes)
UNION ALL BY NAME
SELECT * EXCLUDE (action_type, winning_ptp_id, has_priority_credit, previous_user_id, previous_rule_score)
FROM changes
