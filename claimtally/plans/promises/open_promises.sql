-- Unkept promises on eligible matters that are still running at the run time.
SELECT q.ptp_id, q.matter_id, q.user_id, q.ptp_ts + INTERVAL 30 DAY AS expires_ts,
       (ceil(least(q.first_payment, q.monthly_amount)::DECIMAL(28, 2) * 80) * 0.01)::DECIMAL(18, 2)
           AS amount_needed,
       coalesce(w.paid, 0)::DECIMAL(28, 2) AS paid_so_far, m.current_balance
FROM ${promise_outcomes} q
LEFT JOIN (SELECT ptp_id, sum(amount) AS paid FROM ${window_pairs} GROUP BY 1) w ON w.ptp_id = q.ptp_id
LEFT JOIN matters m ON m.matter_id = q.matter_id
WHERE q.kept_ts IS NULL AND NOT q.has_expired AND q.ptp_ts <= TIMESTAMP '2025-01-01 07:30:00'
  AND coalesce(q.first_payment, q.monthly_amount) IS NOT NULL
  AND q.matter_id IN (SELECT matter_id FROM ${eligible_matters})
