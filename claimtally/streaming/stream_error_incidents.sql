-- Runs of one job's errors with at most 30 minutes between them.
WITH marked AS (
    SELECT *, error_ts - lag(error_ts) OVER (
        PARTITION BY error_procedure ORDER BY error_ts, error_log_id
    ) > INTERVAL 30 MINUTE AS follows_gap
    FROM error_log
)
SELECT error_procedure, min(error_ts) AS start_ts, max(error_ts) AS end_ts, count(*) AS n_errors,
       count(DISTINCT ptp_id) AS n_promises
FROM (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY error_procedure ORDER BY error_ts) AS incident
    FROM marked
)
GROUP BY error_procedure, incident
