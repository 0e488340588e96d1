-- Each distinct promise with every payment on its matter in the next 30 days.
SELECT q.*, p.payment_id, p.payment_ts, p.amount,
       (5 * p.amount::DECIMAL(28, 2) >= 4 * q.first_payment::DECIMAL(28, 2)
        OR 5 * p.amount::DECIMAL(28, 2) >= 4 * q.monthly_amount::DECIMAL(28, 2)) IS TRUE AS amount_ok
FROM (SELECT DISTINCT * FROM promises) q
JOIN payments p
  ON p.matter_id = q.matter_id AND p.payment_ts BETWEEN q.ptp_ts AND q.ptp_ts + INTERVAL 30 DAY
