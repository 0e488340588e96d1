-- Runs of a matter's promises at most 30 days apart, with the payments made while they were open.
WITH marked AS (
    SELECT *, (ptp_ts - lag(ptp_ts) OVER (PARTITION BY matter_id ORDER BY ptp_ts, ptp_id)
               <= INTERVAL 720 HOUR) IS NOT TRUE AS starts_chain
    FROM (SELECT DISTINCT * FROM promises WHERE matter_id IS NOT NULL AND ptp_ts IS NOT NULL)
),
chains AS (
    SELECT matter_id, min(ptp_ts) AS chain_start, max(ptp_ts) + INTERVAL 30 DAY AS chain_end,
           count(*) AS n_promises, count(DISTINCT user_id) AS n_agents
    FROM (SELECT *, sum(starts_chain::INT) OVER (PARTITION BY matter_id ORDER BY ptp_ts) AS chain FROM marked)
    GROUP BY matter_id, chain
)
SELECT c.*, count(p.payment_id) AS n_payments, coalesce(sum(p.amount), 0)::DECIMAL(28, 2) AS paid_amount
FROM chains c
LEFT JOIN payments p ON p.matter_id = c.matter_id AND p.payment_ts BETWEEN c.chain_start AND c.chain_end
GROUP BY ALL
