-- Commission under the newest stored settings.
SELECT payment_id, user_id, cycle_date, rule_set_id, commissionable_amount, base_rate, is_first_payment,
       is_debit_order, final_rate, commission
FROM ${commission_per_rule_set}
WHERE rule_set_id = (SELECT max(rule_set_id) FROM commission_rules)
