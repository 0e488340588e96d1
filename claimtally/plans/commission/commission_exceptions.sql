-- Credited payments without a commission, with the first missing input.
SELECT p.payment_id, coalesce(p.owner_user_id, o.user_id) AS user_id, p.client_id, p.amount,
       CASE WHEN p.payment_ts IS NULL THEN 'no_time'
            WHEN p.owner_user_id IS NULL THEN 'not_stamped'
            WHEN o.ownership_id IS NULL THEN 'no_ownership'
            WHEN o.is_debit_order IS NULL THEN 'unmapped_method'
            WHEN b.base_rate IS NULL THEN 'no_rate'
            ELSE 'no_amount' END AS reason
FROM payments p
LEFT JOIN ${deciding_ownership} o ON o.payment_id = p.payment_id
LEFT JOIN ${commission_backfill} b ON b.payment_id = p.payment_id
WHERE coalesce(p.owner_user_id, o.user_id) IS NOT NULL AND b.commission IS NULL
