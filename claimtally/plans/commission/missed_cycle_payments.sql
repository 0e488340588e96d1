-- Cycle dates with payments that were loaded after 07:30 on the next day.
WITH judged AS (
    SELECT b.*, p.loaded_ts, p.loaded_ts > (b.cycle_date + 1) + TIME '07:30:00' AS missed
    FROM ${commission_backfill} b
    JOIN payments p ON p.payment_id = b.payment_id
)
SELECT cycle_date, count(*) AS n_payments, count(*) FILTER (missed) AS n_missed,
       count(DISTINCT user_id) FILTER (missed) AS n_agents,
       coalesce(sum(commission) FILTER (missed), 0)::DECIMAL(28, 2) AS missed_commission,
       max(loaded_ts) FILTER (missed) AS complete_ts
FROM judged
GROUP BY cycle_date
HAVING bool_or(missed)
