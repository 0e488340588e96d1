-- Matters with more than a thousandth of all payments that have a matter.
SELECT matter_id, count(*) AS approx_payments
FROM payments
WHERE matter_id IS NOT NULL
GROUP BY matter_id
HAVING 1000 * count(*) > (SELECT count(matter_id) FROM payments)
