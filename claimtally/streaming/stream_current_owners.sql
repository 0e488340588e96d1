-- The last change of each trail.
SELECT ownership_id, new_user_id AS user_id, new_rule_score AS rule_score, history_id, modified_ts,
       count(*) OVER trail AS n_changes
FROM ownership_history
WINDOW trail AS (PARTITION BY ownership_id)
QUALIFY row_number() OVER (trail ORDER BY modified_ts DESC, history_id DESC) = 1
