-- Each fault of a trail, in itself or against its ownership row.
WITH steps AS (
    SELECT *, row_number() OVER trail AS place,
           (previous_user_id = lag(new_user_id) OVER trail
            AND previous_rule_score = lag(new_rule_score) OVER trail) IS TRUE AS follows
    FROM ownership_history
    WINDOW trail AS (PARTITION BY ownership_id ORDER BY modified_ts, history_id)
),
trails AS (
    SELECT ownership_id, count(*) AS length, arg_min(action_type, place) AS first_action,
           bool_and(follows OR place = 1) AS is_chained,
           arg_max(new_user_id, place) AS last_user_id, arg_max(new_rule_score, place) AS last_score
    FROM steps
    GROUP BY ownership_id
),
findings AS (
    SELECT ownership_id,
           unnest([
               if(length IS NULL, 'no_history', NULL),
               if(payment_id IS NULL, 'unknown_ownership', NULL),
               if(first_action <> 'INSERT', 'bad_start', NULL),
               if(NOT is_chained, 'broken_chain', NULL),
               if(process_version <> length, 'version_differs', NULL),
               if(last_user_id <> user_id OR last_score <> rule_score, 'state_differs', NULL)
           ]) AS issue,
           coalesce(length, 0) AS n_changes, process_version
    FROM trails
    FULL JOIN ownership USING (ownership_id)
)
SELECT * FROM findings WHERE issue IS NOT NULL
