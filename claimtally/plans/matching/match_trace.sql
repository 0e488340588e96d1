-- Per promise, the payments that pass each condition, and the first condition that none passes.
WITH counted AS (
    SELECT q.ptp_id,
           EXISTS (FROM ${eligible_matters} e WHERE e.matter_id = q.matter_id) AS arrangement_ok,
           coalesce(w.n_in_window, 0) AS n_in_window,
           coalesce(w.n_amount_ok, 0) AS n_amount_ok,
           q.ptp_id IN (SELECT ptp_id FROM ${promise_categories}) AS method_mapped,
           coalesce(s.n, 0) AS n_rule_matched,
           coalesce(won.n, 0) AS n_won
    FROM (SELECT DISTINCT ptp_id, matter_id FROM promises) q
    LEFT JOIN (
        SELECT ptp_id, count(*) AS n_in_window, count(*) FILTER (amount_ok) AS n_amount_ok
        FROM ${window_pairs}
        GROUP BY ptp_id
    ) w USING (ptp_id)
    LEFT JOIN (
        SELECT ptp_id, count(DISTINCT payment_id) AS n FROM ${scored_pairs} GROUP BY ptp_id
    ) s USING (ptp_id)
    LEFT JOIN (SELECT ptp_id, count(*) AS n FROM ${winning_claims} GROUP BY 1) won USING (ptp_id)
)
SELECT *,
       CASE WHEN NOT arrangement_ok THEN 'no_arrangement'
            WHEN n_in_window = 0 THEN 'no_payment_in_window'
            WHEN n_amount_ok = 0 THEN 'below_tolerance'
            WHEN NOT method_mapped THEN 'unmapped_method'
            WHEN n_rule_matched = 0 THEN 'no_rule'
            WHEN ptp_id IN (SELECT ptp_id FROM promises WHERE user_id IS NULL) THEN 'no_agent'
            WHEN n_won = 0 THEN 'outranked'
            ELSE 'won' END AS outcome
FROM counted
