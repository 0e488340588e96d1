-- Each agent's commission per month, with the running total of the year.
WITH months AS (
    SELECT user_id, date_trunc('month', cycle_date)::DATE AS month_start, count(*) AS n_payments,
           count(*) FILTER (commission IS NULL) AS n_unpriced,
           count(*) FILTER (is_first_payment) AS n_first,
           count(*) FILTER (is_debit_order) AS n_debit_order,
           count(*) FILTER (commission = 2000) AS n_at_cap,
           coalesce(sum(commissionable_amount), 0)::DECIMAL(28, 2) AS commissionable_total,
           coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission_total
    FROM ${commission_backfill}
    GROUP BY user_id, month_start
)
SELECT *, sum(commission_total) OVER (
    PARTITION BY user_id, year(month_start) ORDER BY month_start
)::DECIMAL(28, 2) AS year_to_date
FROM months
