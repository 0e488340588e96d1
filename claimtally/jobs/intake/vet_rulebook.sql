-- Every fault of the rulebook, with the promises that it touches.
WITH categorised AS MATERIALIZED (
    SELECT DISTINCT c.ptp_id, c.category_id, p.is_settlement
    FROM ${promise_categories} c
    JOIN promises p ON p.ptp_id = c.ptp_id
),
findings AS (
    SELECT 'method_categories' AS table_name, category_id::VARCHAR AS row_key,
           [if(length(rtrim(category_name, ' ')) > 50, 'name_too_long', NULL)] AS issues,
           (SELECT count(*) FROM categorised u WHERE u.category_id = c.category_id) AS n_promises
    FROM method_categories c
    UNION ALL
    SELECT 'method_mappings', payment_method,
           [
               if(length(rtrim(payment_method, ' ')) > 100, 'name_too_long', NULL),
               if(count(*) OVER (PARTITION BY lower(rtrim(payment_method, ' '))) > 1, 'same_name', NULL),
               if(category_id NOT IN (SELECT category_id FROM method_categories), 'unknown_category', NULL)
           ],
           (
               SELECT count(DISTINCT ptp_id)
               FROM promises p
               WHERE lower(rtrim(p.payment_method, ' ')) = lower(rtrim(m.payment_method, ' '))
           )
    FROM method_mappings m
    UNION ALL
    SELECT 'scoring_rules', rule_id::VARCHAR,
           [
               if(length(rtrim(rule_name, ' ')) > 100, 'name_too_long', NULL),
               if(category_id NOT IN (SELECT category_id FROM method_categories), 'unknown_category', NULL),
               if(min_amount > max_amount, 'empty_band', NULL),
               if(EXISTS (
                   FROM scoring_rules o
                   WHERE o.rule_id <> r.rule_id AND o.is_active AND r.is_active
                     AND o.category_id = r.category_id AND o.is_settlement = r.is_settlement
                     AND (greatest(o.min_amount, r.min_amount) > least(o.max_amount, r.max_amount)) IS NOT TRUE
               ), 'overlap', NULL)
           ],
           (
               SELECT count(*)
               FROM categorised u
               WHERE u.category_id = r.category_id AND u.is_settlement = r.is_settlement
           )
    FROM scoring_rules r
)
SELECT table_name, row_key, issue, issue IN ('name_too_long', 'same_name') AS is_blocking, n_promises
FROM (SELECT *, unnest(issues) AS issue FROM findings)
WHERE issue IS NOT NULL
