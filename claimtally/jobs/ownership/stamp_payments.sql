-- The payments after all promises have been merged as one batch.
WITH credits AS (
    SELECT * FROM ${assign_ownership} QUALIFY ownership_id = max(ownership_id) OVER (PARTITION BY payment_id)
),
restamped AS (
    SELECT p.* REPLACE (
        c.user_id AS owner_user_id,
        if(p.payment_ts::DATE - c.ownership_ts::DATE > 30 AND p.amount > m.current_balance,
           m.current_balance, p.amount) AS commissionable_amount
    )
    FROM payments p
    JOIN credits c ON c.payment_id = p.payment_id
    JOIN matters m ON m.matter_id = p.matter_id
    WHERE p.matter_id IN (SELECT matter_id FROM promises)
)
SELECT * FROM restamped
UNION ALL
SELECT * FROM payments WHERE payment_id NOT IN (SELECT payment_id FROM restamped)
