-- The categories of each promise's method.
SELECT DISTINCT q.ptp_id, k.category_id, q.payment_method, k.category_name, k.priority,
       k.is_debit_order, k.immediate_credit
FROM promises q
JOIN ${known_methods} k ON k.folded = lower(rtrim(q.payment_method, ' '))
