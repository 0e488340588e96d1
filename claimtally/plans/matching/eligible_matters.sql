-- Matters in a fixed arrangement at the run time or within the 14 days before it.
SELECT matter_id,
       bool_or(is_active IS TRUE) AS has_active,
       CASE WHEN NOT bool_or(is_active IS TRUE) THEN max(end_ts) + INTERVAL 14 DAY END AS eligible_until
FROM arrangements
GROUP BY matter_id
HAVING bool_or(is_active IS TRUE) OR max(end_ts) >= TIMESTAMP '2024-12-18 07:30:00'
