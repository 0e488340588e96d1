-- Who held each credit at the start of October 2024, and who holds it now.
SELECT h.ownership_id, h.new_user_id AS user_id, h.new_rule_score AS rule_score, h.modified_ts AS changed_ts,
       count(*) OVER trail AS n_changes, o.payment_id, o.user_id AS current_user_id
FROM ownership_history h
LEFT JOIN ownership o ON o.ownership_id = h.ownership_id
WHERE h.modified_ts <= TIMESTAMP '2024-10-01 00:00:00'
WINDOW trail AS (PARTITION BY h.ownership_id)
QUALIFY row_number() OVER (trail ORDER BY h.modified_ts DESC, h.history_id DESC) = 1
