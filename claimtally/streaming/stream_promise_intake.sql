-- Distinct promises per day and agent.
SELECT ptp_ts::DATE AS ptp_date, user_id, count(*) AS n_promises,
       count(*) FILTER (is_settlement) AS n_settlements,
       count(*) FILTER (loaded_ts::DATE - ptp_ts::DATE > 1) AS n_late,
       sum(coalesce(first_payment, monthly_amount, 0))::DECIMAL(28, 2) AS promised_amount
FROM (SELECT DISTINCT * FROM promises WHERE ptp_ts IS NOT NULL)
GROUP BY ptp_date, user_id
