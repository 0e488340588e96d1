-- Promises counted by outcome.
SELECT outcome, count(DISTINCT ptp_id) AS n_promises, count(DISTINCT matter_id) AS n_matters,
       count(DISTINCT user_id) AS n_agents,
       count(DISTINCT ptp_id) / (SELECT count(DISTINCT ptp_id) FROM promises) AS share
FROM ${match_trace}
JOIN promises USING (ptp_id)
GROUP BY outcome
