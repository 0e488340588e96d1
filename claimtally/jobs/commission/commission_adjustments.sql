-- Each agent's monthly commission before and after the ownership job.
SELECT user_id, date_trunc('month', cycle_date)::DATE AS month_start,
       coalesce(sum(b.commission), 0)::DECIMAL(28, 2) AS commission_before,
       coalesce(sum(a.commission), 0)::DECIMAL(28, 2) AS commission_after,
       (commission_after - commission_before)::DECIMAL(28, 2) AS adjustment,
       count(*) FILTER (b.payment_ts IS NULL) AS n_gained,
       count(*) FILTER (a.payment_ts IS NULL) AS n_lost
FROM ${commission_backfill} b
FULL JOIN ${promises_to_commission} a USING (payment_id, user_id, cycle_date)
GROUP BY user_id, month_start
