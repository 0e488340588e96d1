-- Each distinct promise that has a matter and a time, with the first payment that keeps it, if any.
SELECT q.*, k.payment_id, k.payment_ts AS kept_ts, q.ptp_ts < TIMESTAMP '2024-12-02 07:30:00' AS has_expired
FROM (SELECT DISTINCT * FROM promises WHERE matter_id IS NOT NULL AND ptp_ts IS NOT NULL) q
LEFT JOIN (
    SELECT DISTINCT ON (ptp_id) ptp_id, payment_id, payment_ts
    FROM ${window_pairs}
    WHERE amount_ok
    ORDER BY ptp_id, payment_ts, payment_id
) k ON k.ptp_id = q.ptp_id
