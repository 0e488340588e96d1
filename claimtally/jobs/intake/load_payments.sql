-- Control totals of the payment feed per date and status.
SELECT payment_ts::DATE AS payment_date,
       CASE WHEN payment_ts IS NULL THEN 'no_time'
            WHEN amount IS NULL THEN 'no_amount'
            WHEN matter_id IS NULL THEN 'no_matter'
            WHEN client_id IS NULL THEN 'no_client'
            ELSE 'accepted' END AS status,
       count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (loaded_ts::DATE - payment_ts::DATE > 1) AS n_late, max(loaded_ts) AS last_loaded_ts
FROM payments
GROUP BY payment_date, status
