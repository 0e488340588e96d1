-- Each distinct promise with its number of copies and the first reason to set it aside.
SELECT *,
       CASE WHEN matter_id IS NULL THEN 'no_matter'
            WHEN ptp_ts IS NULL THEN 'no_time'
            WHEN user_id IS NULL THEN 'no_agent'
            WHEN coalesce(first_payment, monthly_amount) IS NULL THEN 'no_amount'
            WHEN coalesce(rtrim(payment_method, ' '), '') = '' THEN 'no_method'
            WHEN length(rtrim(payment_method, ' ')) > 100 THEN 'method_too_long'
            WHEN is_settlement IS NULL THEN 'no_settlement_flag'
            ELSE 'accepted' END AS status
FROM (SELECT *, count(*) AS n_copies FROM promises GROUP BY ALL)
