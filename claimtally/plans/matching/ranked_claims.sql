-- All claims, numbered from the best on each payment.
WITH baselines AS (
    SELECT matter_id, max(amount) AS previous_amount
    FROM payments p
    WHERE EXISTS (FROM promises q WHERE q.matter_id = p.matter_id AND q.ptp_ts > p.payment_ts)
    GROUP BY matter_id
),
claims AS (
    SELECT *, ${priority_credit} AS has_priority_credit
    FROM ${scored_pairs}
    LEFT JOIN baselines USING (matter_id)
    WHERE user_id IS NOT NULL AND matter_id IN (SELECT matter_id FROM ${eligible_matters})
)
SELECT *, row_number() OVER (
    PARTITION BY payment_id
    ORDER BY has_priority_credit DESC, rule_score DESC, priority, ptp_ts, ptp_id, rule_id
) AS place
FROM claims
