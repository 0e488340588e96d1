-- The status of each promise at the run time.
SELECT ptp_id, matter_id, user_id,
       CASE WHEN kept_ts IS NOT NULL THEN 'kept' WHEN has_expired THEN 'broken' ELSE 'open' END AS status,
       payment_id, kept_ts
FROM ${promise_outcomes}
