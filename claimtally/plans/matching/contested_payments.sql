-- Payments claimed by several agents, with the winner and the best claim of another agent.
WITH claims AS ${ranked_claims},
counts AS (
    SELECT payment_id, count(*) AS n_claims, count(DISTINCT user_id) AS n_agents FROM claims GROUP BY 1
)
SELECT w.payment_id, n_claims, n_agents, w.user_id AS winner_user_id, w.ptp_id AS winner_ptp_id,
       r.user_id AS rival_user_id, r.ptp_id AS rival_ptp_id, r.place AS rival_rank,
       CASE WHEN w.has_priority_credit <> r.has_priority_credit THEN 'priority_credit'
            WHEN w.rule_score <> r.rule_score THEN 'rule_score'
            WHEN w.priority <> r.priority THEN 'category_priority'
            WHEN w.ptp_ts <> r.ptp_ts THEN 'promise_time'
            ELSE 'promise_id' END AS decided_by
FROM claims w
JOIN claims r ON r.payment_id = w.payment_id AND r.user_id <> w.user_id
JOIN counts c ON c.payment_id = w.payment_id
WHERE w.place = 1
QUALIFY r.place = min(r.place) OVER (PARTITION BY w.payment_id)
