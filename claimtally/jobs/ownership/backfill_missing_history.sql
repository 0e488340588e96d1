-- An opening history row for each ownership row that has no trail.
SELECT (SELECT coalesce(max(history_id), 0) FROM ownership_history)
           + row_number() OVER (ORDER BY ownership_id) AS history_id,
       ownership_id, 'INSERT' AS action_type, NULL::BIGINT AS previous_user_id, user_id AS new_user_id,
       NULL::INT AS previous_rule_score, rule_score AS new_rule_score,
       'Initial ownership assignment' AS reason, user_id AS modified_by,
       TIMESTAMP '2025-01-01 07:30:00' AS modified_ts
FROM ownership
WHERE ownership_id NOT IN (SELECT ownership_id FROM ownership_history)
