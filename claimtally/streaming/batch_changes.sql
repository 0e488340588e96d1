-- The inserts and updates of merging the batches one after the other, followed step by step.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY batch_ts) AS turn FROM ${batch_winners}
),
starts AS MATERIALIZED (
    SELECT *, 0::BIGINT AS turn, NULL::TIMESTAMP AS batch_ts, false AS has_priority_credit,
           NULL::BIGINT AS previous_user_id, NULL::INT AS previous_rule_score, false AS has_changed
    FROM ownership
    UNION ALL BY NAME
    SELECT *, 1 AS process_version, true AS is_active, true AS has_changed,
           (SELECT coalesce(max(ownership_id), 0) FROM ownership)
               + row_number() OVER (ORDER BY batch_ts, payment_id) AS ownership_id
    FROM turns
    WHERE turn = 1 AND payment_id NOT IN (SELECT payment_id FROM ownership)
),
states AS (
    FROM starts
    UNION ALL
    SELECT s.* REPLACE (
        w.turn AS turn, w.batch_ts AS batch_ts, w.has_priority_credit AS has_priority_credit,
        s.user_id AS previous_user_id, s.rule_score AS previous_rule_score, wins AS has_changed,
        if(wins, w.user_id, s.user_id) AS user_id,
        if(wins, w.rule_id, s.rule_id) AS rule_id,
        if(wins, w.rule_score, s.rule_score) AS rule_score,
        if(wins, w.ownership_ts, s.ownership_ts) AS ownership_ts,
        s.process_version + wins::INT AS process_version
    )
    FROM states s
    JOIN turns w ON w.payment_id = s.payment_id AND w.turn = s.turn + 1,
    LATERAL (
        SELECT (w.user_id, w.rule_id) <> (s.user_id, s.rule_id)
            OR (w.rule_score, w.has_priority_credit) > (s.rule_score, false) AS wins
    )
)
SELECT * EXCLUDE (turn, has_changed) FROM states WHERE has_changed
