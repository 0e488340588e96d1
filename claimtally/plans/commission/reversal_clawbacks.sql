-- Commission on payments that were reversed, found by keeping a stack of each group's standing payments.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT payment_id, payment_ts, amount < 0 AS is_reversal,
           min(payment_id) OVER alike AS group_id,
           row_number() OVER (alike ORDER BY payment_ts, amount < 0, payment_id) AS place
    FROM payments
    WHERE matter_id IS NOT NULL AND client_id IS NOT NULL AND payment_ts IS NOT NULL AND amount <> 0
    WINDOW alike AS (PARTITION BY matter_id, client_id, abs(amount))
    QUALIFY min(amount) OVER alike < 0
),
steps AS (
    SELECT DISTINCT group_id, 0::BIGINT AS place, []::BIGINT[] AS standing, NULL::BIGINT AS undone_id
    FROM entries
    UNION ALL
    SELECT e.group_id, e.place,
           CASE WHEN e.is_reversal THEN s.standing[2:] ELSE list_prepend(e.payment_id, s.standing) END,
           CASE WHEN e.is_reversal THEN s.standing[1] END
    FROM steps s
    JOIN entries e ON e.group_id = s.group_id AND e.place = s.place + 1
),
priced AS MATERIALIZED ${commission_backfill}
SELECT p.payment_id, p.user_id, p.cycle_date, e.payment_id AS reversal_id, e.payment_ts AS reversed_ts,
       p.commission, (p.commission::DECIMAL(27, 2) + coalesce(r.commission, 0))::DECIMAL(28, 2) AS clawback
FROM steps s
JOIN entries e ON e.group_id = s.group_id AND e.place = s.place
JOIN priced p ON p.payment_id = s.undone_id
LEFT JOIN priced r ON r.payment_id = e.payment_id AND r.user_id = p.user_id
WHERE p.commission IS NOT NULL
