-- The payments in each promise's window, and whether they keep it.
SELECT ptp_id, payment_id, matter_id, amount, (payment_ts::DATE - ptp_ts::DATE)::INT AS days_after, amount_ok
FROM ${window_pairs}
