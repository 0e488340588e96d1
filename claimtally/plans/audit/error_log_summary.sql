-- Errors per job and pattern of the message's first line.
SELECT error_procedure,
       regexp_replace(string_split(error_message, chr(10))[1], '[0-9]+', '#', 'g') AS message_pattern,
       count(*) AS n_errors, count(*) - count(ptp_id) AS n_run_level, count(DISTINCT ptp_id) AS n_promises,
       count(DISTINCT error_ts::DATE) AS n_days, min(error_ts) AS first_ts, max(error_ts) AS last_ts
FROM error_log
GROUP BY error_procedure, message_pattern
