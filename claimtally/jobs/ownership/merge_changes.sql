-- The rows that merging a relation named winners into ownership inserts or updates.
SELECT o.* REPLACE (w.user_id AS user_id, w.rule_id AS rule_id, w.rule_score AS rule_score,
                    w.ownership_ts AS ownership_ts, o.process_version + 1 AS process_version),
       'UPDATE' AS action_type, w.ptp_id AS winning_ptp_id, w.has_priority_credit,
       o.user_id AS previous_user_id, o.rule_score AS previous_rule_score
FROM ownership o
JOIN winners w ON w.payment_id = o.payment_id
WHERE (w.user_id, w.rule_id) <> (o.user_id, o.rule_id)
   OR (w.rule_score, w.has_priority_credit) > (o.rule_score, false)
UNION ALL BY NAME
SELECT *, 1 AS process_version, true AS is_active, 'INSERT' AS action_type, ptp_id AS winning_ptp_id,
       (SELECT coalesce(max(ownership_id), 0) FROM ownership)
           + row_number() OVER (ORDER BY payment_id) AS ownership_id
FROM winners
WHERE payment_id NOT IN (SELECT payment_id FROM ownership)
