-- The mappings, with the promises' unknown methods added to the least preferred category.
SELECT *, false AS is_new FROM method_mappings
UNION ALL
SELECT folded, (SELECT category_id FROM method_categories ORDER BY priority DESC, category_id DESC LIMIT 1),
       true, TIMESTAMP '2025-01-01 07:30:00', true
FROM (
    SELECT lower(rtrim(payment_method, ' ')) AS folded FROM promises
    EXCEPT
    SELECT lower(rtrim(payment_method, ' ')) FROM method_mappings
)
WHERE length(folded) BETWEEN 1 AND 100 AND EXISTS (FROM method_categories)
