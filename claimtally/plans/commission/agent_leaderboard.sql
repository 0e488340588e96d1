-- The ten best-earning agents of each month, with their rank in the month before.
WITH ranked AS (
    SELECT month_start, user_id, commission_total,
           rank() OVER (PARTITION BY month_start ORDER BY commission_total DESC) AS month_rank
    FROM ${agent_monthly_statement}
)
SELECT r.*, p.month_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.user_id = r.user_id AND p.month_start = r.month_start - INTERVAL 1 MONTH
WHERE r.month_rank <= 10
