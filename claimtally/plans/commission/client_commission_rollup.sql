-- Commission per client and month, with all subtotals.
SELECT ['client_month', 'client', 'month', 'total'][1 + grouping(client_id, month_start)] AS grain,
       client_id, month_start, count(*) AS n_payments, count(DISTINCT user_id) AS n_agents,
       coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS collected,
       coalesce(sum(commission), 0)::DECIMAL(28, 2) AS commission_total,
       commission_total::DOUBLE / nullif(collected, 0)::DOUBLE AS effective_rate
FROM (SELECT *, date_trunc('month', cycle_date)::DATE AS month_start FROM ${commission_backfill})
GROUP BY CUBE (client_id, month_start)
HAVING count(*) > 0
