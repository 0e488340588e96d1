-- Stored commission after December has been recalculated from the new ownership.
SELECT *
FROM ${commission_backfill}
WHERE cycle_date NOT BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
UNION ALL
SELECT * REPLACE (TIMESTAMP '2025-01-02 07:30:00' AS calculated_ts)
FROM ${promises_to_commission}
WHERE cycle_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
