-- The changes of merging only the promises that the error log names.
WITH logged AS MATERIALIZED (FROM promises WHERE ptp_id IN (SELECT ptp_id FROM error_log)),
winners AS (WITH promises AS (FROM logged) FROM ${winning_claims})
SELECT ownership_id, payment_id, action_type, winning_ptp_id, previous_user_id, user_id, rule_id,
       rule_score, process_version
FROM ${merge_changes}
