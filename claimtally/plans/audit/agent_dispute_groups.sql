-- Connected groups of agents who each took at least two credits from the other.
WITH RECURSIVE takings AS (
    SELECT new_user_id AS taker, previous_user_id AS loser
    FROM ownership_history
    WHERE previous_user_id <> new_user_id
    GROUP BY taker, loser
    HAVING count(DISTINCT ownership_id) >= 2
),
links AS (SELECT taker, loser FROM takings WHERE (loser, taker) IN (SELECT (taker, loser) FROM takings)),
reached (user_id, other) AS (
    SELECT taker, taker FROM links
    UNION
    SELECT l.loser, r.other FROM reached r JOIN links l ON l.taker = r.user_id AND r.other < l.loser
),
members AS (SELECT user_id, min(other) AS group_id FROM reached GROUP BY user_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(*) FROM links WHERE taker = user_id) AS n_links
FROM members
