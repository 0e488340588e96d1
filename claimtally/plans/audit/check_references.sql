-- The rows that point to a parent row which does not exist.
SELECT *
FROM (
    SELECT 'promises', 'matter_id', 'matters',
           (SELECT count(matter_id) FROM promises), count(matter_id), count(DISTINCT matter_id)
    FROM promises ANTI JOIN matters USING (matter_id)
    UNION ALL
    SELECT 'payments', 'matter_id', 'matters',
           (SELECT count(matter_id) FROM payments), count(matter_id), count(DISTINCT matter_id)
    FROM payments ANTI JOIN matters USING (matter_id)
    UNION ALL
    SELECT 'arrangements', 'matter_id', 'matters',
           (SELECT count(matter_id) FROM arrangements), count(matter_id), count(DISTINCT matter_id)
    FROM arrangements ANTI JOIN matters USING (matter_id)
    UNION ALL
    SELECT 'payments', 'client_id', 'rates',
           (SELECT count(client_id) FROM payments), count(client_id), count(DISTINCT client_id)
    FROM payments ANTI JOIN rates USING (client_id)
    UNION ALL
    SELECT 'ownership', 'payment_id', 'payments',
           (SELECT count(payment_id) FROM ownership), count(payment_id), count(DISTINCT payment_id)
    FROM ownership ANTI JOIN payments USING (payment_id)
    UNION ALL
    SELECT 'ownership', 'ptp_id', 'promises',
           (SELECT count(ptp_id) FROM ownership), count(ptp_id), count(DISTINCT ptp_id)
    FROM ownership ANTI JOIN promises USING (ptp_id)
    UNION ALL
    SELECT 'error_log', 'ptp_id', 'promises',
           (SELECT count(ptp_id) FROM error_log), count(ptp_id), count(DISTINCT ptp_id)
    FROM error_log ANTI JOIN promises USING (ptp_id)
    UNION ALL
    SELECT 'ownership', 'rule_id', 'scoring_rules',
           (SELECT count(rule_id) FROM ownership), count(rule_id), count(DISTINCT rule_id)
    FROM ownership ANTI JOIN scoring_rules USING (rule_id)
    UNION ALL
    SELECT 'ownership_history', 'ownership_id', 'ownership',
           (SELECT count(ownership_id) FROM ownership_history),
           count(ownership_id), count(DISTINCT ownership_id)
    FROM ownership_history ANTI JOIN ownership USING (ownership_id)
    UNION ALL
    SELECT 'method_mappings', 'category_id', 'method_categories',
           (SELECT count(category_id) FROM method_mappings), count(category_id), count(DISTINCT category_id)
    FROM method_mappings ANTI JOIN method_categories USING (category_id)
    UNION ALL
    SELECT 'scoring_rules', 'category_id', 'method_categories',
           (SELECT count(category_id) FROM scoring_rules), count(category_id), count(DISTINCT category_id)
    FROM scoring_rules ANTI JOIN method_categories USING (category_id)
) AS checks (table_name, column_name, parent_table, n_checked, n_orphans, n_missing_values)
