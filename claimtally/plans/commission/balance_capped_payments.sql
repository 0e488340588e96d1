-- Payments above their matter's balance, more than 30 days after their credit.
SELECT p.payment_id, p.matter_id, o.user_id, (p.payment_ts::DATE - o.ownership_ts::DATE)::INT AS days_after,
       p.amount, m.current_balance AS commissionable_amount,
       (p.amount::DECIMAL(27, 2) - m.current_balance)::DECIMAL(28, 2) AS excess_amount
FROM payments p
JOIN ${deciding_ownership} o ON o.payment_id = p.payment_id
JOIN matters m ON m.matter_id = p.matter_id
WHERE p.amount > m.current_balance AND days_after > 30
