-- Runs of days without a rate between each client's first and last payment.
WITH days AS (
    SELECT client_id,
           unnest(generate_series(min(payment_ts)::DATE, max(payment_ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM payments
    WHERE client_id IS NOT NULL
    GROUP BY client_id
),
uncovered AS (
    SELECT *, day - row_number() OVER (PARTITION BY client_id ORDER BY day)::INT AS run
    FROM days d
    WHERE NOT EXISTS (FROM rates r WHERE r.client_id = d.client_id AND day BETWEEN from_date AND to_date)
),
gaps AS (
    SELECT client_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days
    FROM uncovered
    GROUP BY client_id, run
)
SELECT g.*, count(p.payment_id) AS n_payments, count(p.owner_user_id) AS n_stamped,
       coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS total_amount
FROM gaps g
LEFT JOIN payments p ON p.client_id = g.client_id AND p.payment_ts::DATE BETWEEN gap_start AND gap_end
GROUP BY ALL
