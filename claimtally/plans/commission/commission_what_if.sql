-- Each agent's commission under every stored set of settings.
SELECT rule_set_id, user_id, coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission_total,
       coalesce(sum(standard_commission), 0)::DECIMAL(28, 2) AS standard_total,
       (commission_total - standard_total)::DECIMAL(28, 2) AS difference,
       count(*) FILTER (earned > max_commission) AS n_capped
FROM ${commission_per_rule_set}
GROUP BY rule_set_id, user_id
