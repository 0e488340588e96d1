-- Per batch and matter, the payments before the batch's latest promise.
SELECT b.batch_ts, b.matter_id, b.latest_ptp_ts, count(*) AS n_prior,
       max(p.amount) AS previous_amount, max(p.payment_ts) AS previous_ts
FROM (SELECT loaded_ts AS batch_ts, matter_id, max(ptp_ts) AS latest_ptp_ts FROM promises GROUP BY ALL) b
JOIN payments p ON p.matter_id = b.matter_id AND p.payment_ts < b.latest_ptp_ts
GROUP BY ALL
