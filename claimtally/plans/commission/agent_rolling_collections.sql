-- Each agent's stamped payments per day and over that day and the 29 before it.
WITH owned AS (
    SELECT owner_user_id AS user_id, payment_ts::DATE AS day, matter_id, amount FROM payments
)
SELECT d.user_id, d.day AS payment_date, count(*) FILTER (o.day = d.day) AS n_payments,
       coalesce(sum(o.amount) FILTER (o.day = d.day), 0)::DECIMAL(28, 2) AS day_amount,
       coalesce(sum(o.amount), 0)::DECIMAL(28, 2) AS amount_30d,
       count(DISTINCT o.matter_id) AS matters_30d
FROM (SELECT DISTINCT user_id, day FROM owned) d
JOIN owned o ON o.user_id = d.user_id AND o.day BETWEEN d.day - 29 AND d.day
GROUP BY d.user_id, d.day
