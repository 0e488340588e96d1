-- The error rows for batches that hold a promise without an agent.
WITH failed AS (SELECT DISTINCT loaded_ts FROM promises WHERE user_id IS NULL),
entries AS (
    SELECT DISTINCT loaded_ts, ptp_id, matter_id, payment_method FROM promises JOIN failed USING (loaded_ts)
    UNION ALL BY NAME
    FROM failed
)
SELECT (SELECT coalesce(max(error_log_id), 0) FROM error_log)
           + row_number() OVER (ORDER BY loaded_ts, ptp_id NULLS FIRST) AS error_log_id,
       TIMESTAMP '2025-01-01 07:30:00' AS error_ts, loaded_ts AS batch_ts, ptp_id, matter_id, payment_method,
       'Batch rejected: it has a promise without a user_id.' AS error_message,
       'log_failed_batches' AS error_procedure
FROM entries
