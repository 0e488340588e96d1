-- The credits that moved between each ordered pair of agents.
WITH flows AS (
    SELECT h.previous_user_id AS from_user_id, h.new_user_id AS to_user_id, count(*) AS n_transfers,
           count(*) FILTER (h.new_rule_score < h.previous_rule_score) AS n_score_drops,
           coalesce(sum(o.payment_amount), 0)::DECIMAL(28, 2) AS amount_moved
    FROM (SELECT DISTINCT * EXCLUDE (history_id) FROM ownership_history) h
    LEFT JOIN ownership o ON o.ownership_id = h.ownership_id
    WHERE h.previous_user_id <> h.new_user_id
    GROUP BY from_user_id, to_user_id
)
SELECT f.*, coalesce(back.n_transfers, 0) AS n_reverse
FROM flows f
LEFT JOIN flows back ON back.from_user_id = f.to_user_id AND back.to_user_id = f.from_user_id
