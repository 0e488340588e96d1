-- Matters by the month of their first payment, followed through the months after it.
WITH dated AS (
    SELECT *, date_trunc('month', min(payment_ts) OVER (PARTITION BY matter_id))::DATE AS cohort_month
    FROM payments
    WHERE matter_id IS NOT NULL AND payment_ts IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT matter_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, payment_ts::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT matter_id) FILTER (amount > 0) AS n_paying, n_paying / cohort_size AS paying_share,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount
FROM dated
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
