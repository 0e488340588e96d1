-- Every commission row priced under every stored set of settings.
WITH standard AS MATERIALIZED ${commission_backfill},
factors AS (
    SELECT *, s.rule_set_id, s.max_commission, s.stacking,
           if(is_first_payment, s.activation_multiplier, 1.00) AS a,
           if(is_debit_order, s.debit_order_multiplier, 1.00) AS d
    FROM (SELECT *, unnest((SELECT list(commission_rules) FROM commission_rules)) AS s FROM standard)
)
SELECT * EXCLUDE (final_rate, commission), commission AS standard_commission,
       base_rate * if(stacking = 'add', a + d - 1.00, a * d) AS exact_rate,
       commissionable_amount::DECIMAL(20, 2) * exact_rate AS earned,
       round(exact_rate, 4)::DECIMAL(12, 4) AS final_rate,
       round(if(earned > max_commission, max_commission, earned), 2)::DECIMAL(18, 2) AS commission
FROM factors
