-- Each payment's ownership row with the highest id. Its flag is null if its method is unknown.
SELECT o.*, k.is_debit_order
FROM ownership o
LEFT JOIN (SELECT folded, bool_or(is_debit_order) AS is_debit_order FROM ${known_methods} GROUP BY 1) k
  ON k.folded = lower(rtrim(o.payment_method, ' '))
QUALIFY ownership_id = max(ownership_id) OVER (PARTITION BY payment_id)
