-- Each folded method name with its existing categories.
SELECT lower(rtrim(m.payment_method, ' ')) AS folded, c.*, bool_or(m.is_active) AS mapping_active
FROM method_mappings m
JOIN method_categories c ON c.category_id = m.category_id
GROUP BY ALL
