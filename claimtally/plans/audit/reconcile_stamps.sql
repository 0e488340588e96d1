-- Each disagreement between a payment's stamp and its ownership rows.
WITH findings AS (
    SELECT payment_id, o.ownership_id, o.user_id, p.owner_user_id,
           p.loaded_ts IS NOT NULL AND o.ownership_id IS NOT NULL AS has_both,
           unnest([
               if(p.loaded_ts IS NULL, 'unknown_payment', NULL),
               if(o.n_rows > 1, 'several_rows', NULL),
               if(p.owner_user_id IS NOT NULL AND o.ownership_id IS NULL, 'stamp_without_ownership', NULL),
               if(has_both AND p.owner_user_id IS NULL, 'not_stamped', NULL),
               if(p.owner_user_id <> o.user_id, 'owner_differs', NULL),
               if(has_both AND p.amount IS DISTINCT FROM o.payment_amount, 'amount_differs', NULL),
               if(has_both AND p.matter_id IS DISTINCT FROM o.matter_id, 'matter_differs', NULL)
           ]) AS issue
    FROM payments p
    FULL JOIN (
        SELECT *, count(*) OVER (PARTITION BY payment_id) AS n_rows
        FROM ownership
        QUALIFY ownership_id = max(ownership_id) OVER (PARTITION BY payment_id)
    ) o USING (payment_id)
)
SELECT payment_id, issue, ownership_id, user_id, owner_user_id FROM findings WHERE issue IS NOT NULL
