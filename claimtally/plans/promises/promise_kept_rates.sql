-- The share of expired promises that were kept, per agent and month and per month.
SELECT *, n_kept / n_promises AS kept_rate,
       sum(n_kept) OVER months / sum(n_promises) OVER months AS month_kept_rate
FROM (
    SELECT user_id, date_trunc('month', ptp_ts)::DATE AS month_start, count(*) AS n_promises,
           count(kept_ts) AS n_kept, count(*) FILTER (kept_ts::DATE = ptp_ts::DATE) AS n_same_day
    FROM ${promise_outcomes}
    WHERE has_expired
    GROUP BY user_id, month_start
)
WINDOW months AS (PARTITION BY month_start)
