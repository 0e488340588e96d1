-- Payments whose winner relies on an inactive mapping or on a rule outside its dates.
WITH claims AS ${ranked_claims},
strict_winners AS (
    SELECT *
    FROM claims
    WHERE mapping_active AND payment_ts >= start_ts AND (payment_ts > end_ts) IS NOT TRUE
    QUALIFY place = min(place) OVER (PARTITION BY payment_id)
)
SELECT w.payment_id, w.amount AS payment_amount, w.user_id, w.ptp_id, w.rule_id,
       s.user_id AS strict_user_id, s.ptp_id AS strict_ptp_id, s.rule_id AS strict_rule_id,
       CASE WHEN s.user_id IS NULL THEN 'unowned'
            WHEN s.user_id <> w.user_id THEN 'other_agent'
            ELSE 'same_agent' END AS effect
FROM claims w
LEFT JOIN strict_winners s ON s.payment_id = w.payment_id
WHERE w.place = 1 AND s.place IS DISTINCT FROM 1
