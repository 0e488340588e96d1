-- Each agent's commission per cycle date.
SELECT user_id, cycle_date, count(*) AS n_payments, count(*) FILTER (is_first_payment) AS n_first,
       count(*) FILTER (commission IS NULL) AS n_unpriced,
       coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission_total
FROM ${commission_backfill}
GROUP BY user_id, cycle_date
