-- Per matter, the runs of consecutive broken promises.
WITH placed AS (
    SELECT matter_id, ptp_ts, kept_ts IS NULL AS is_broken,
           row_number() OVER (PARTITION BY matter_id ORDER BY ptp_ts, ptp_id) AS place
    FROM ${promise_outcomes}
    WHERE has_expired
),
streaks AS (
    SELECT *, place - max(if(is_broken, 0, place)) OVER (PARTITION BY matter_id ORDER BY place) AS streak
    FROM placed
)
SELECT matter_id, count(*) AS n_promises, count(*) FILTER (is_broken) AS n_broken,
       max(streak) AS longest_streak, arg_max(streak, place) AS current_streak,
       max(ptp_ts) FILTER (is_broken) AS last_broken_ts
FROM streaks
GROUP BY matter_id
HAVING bool_or(is_broken)
