-- Runs of consecutive history rows with the same new agent.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY ownership_id ORDER BY modified_ts, history_id) AS place,
           row_number() OVER (PARTITION BY ownership_id, new_user_id ORDER BY modified_ts, history_id) AS own
    FROM ownership_history
)
SELECT ownership_id, row_number() OVER runs AS period_no, new_user_id AS user_id,
       min(modified_ts) AS valid_from, lead(min(modified_ts)) OVER runs AS valid_to,
       count(*) AS n_changes, arg_max(new_rule_score, place) AS rule_score
FROM placed
GROUP BY ownership_id, new_user_id, place - own
WINDOW runs AS (PARTITION BY ownership_id ORDER BY min(place))
