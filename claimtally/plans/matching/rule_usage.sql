-- How often each rule matches, overlaps with another and wins.
SELECT r.rule_id, r.rule_name, r.is_active, count(c.place) AS n_claims,
       count(*) FILTER (c.n_rules > 1) AS n_overlapping, count(*) FILTER (c.place = 1) AS n_wins,
       coalesce(sum(c.amount) FILTER (c.place = 1), 0)::DECIMAL(28, 2) AS won_amount
FROM scoring_rules r
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY ptp_id, payment_id) AS n_rules FROM ${ranked_claims}
) c ON c.rule_id = r.rule_id
GROUP BY r.rule_id, r.rule_name, r.is_active
