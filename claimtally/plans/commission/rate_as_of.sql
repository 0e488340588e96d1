-- The client's rate on each payment's date: the latest to start, then the highest.
SELECT p.payment_id, p.client_id, p.payment_ts::DATE AS cycle_date,
       count(r.client_id) OVER (PARTITION BY p.payment_id) AS n_valid_rates, r.rate, r.from_date
FROM payments p
LEFT JOIN (SELECT DISTINCT * FROM rates) r
  ON r.client_id = p.client_id AND p.payment_ts::DATE BETWEEN r.from_date AND r.to_date
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY r.from_date DESC, r.rate DESC NULLS LAST) = 1
