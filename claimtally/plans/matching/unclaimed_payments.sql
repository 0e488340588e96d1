-- Payments without a claim, with the first condition that no promise passes.
WITH pairs AS ${window_pairs}
SELECT payment_id, matter_id, amount,
       CASE WHEN matter_id IS NULL OR payment_ts IS NULL OR amount IS NULL THEN 'incomplete'
            WHEN matter_id NOT IN (SELECT matter_id FROM ${eligible_matters}) THEN 'no_arrangement'
            WHEN payment_id NOT IN (SELECT payment_id FROM pairs) THEN 'no_promise_in_window'
            WHEN payment_id NOT IN (SELECT payment_id FROM pairs WHERE amount_ok) THEN 'below_tolerance'
            WHEN payment_id NOT IN (
                SELECT payment_id FROM pairs JOIN ${promise_categories} USING (ptp_id) WHERE amount_ok
            ) THEN 'unmapped_method'
            WHEN payment_id NOT IN (SELECT payment_id FROM ${scored_pairs}) THEN 'no_rule'
            ELSE 'no_agent' END AS reason
FROM payments
WHERE payment_id NOT IN (SELECT payment_id FROM ${match_candidates})
