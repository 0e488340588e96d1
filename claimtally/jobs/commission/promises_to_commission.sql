-- Commission over the ownership and stamps that the ownership job leaves.
WITH new_payments AS MATERIALIZED ${stamp_payments},
new_ownership AS MATERIALIZED ${assign_ownership}
SELECT *
FROM (
    WITH payments AS (FROM new_payments), ownership AS (FROM new_ownership)
    FROM ${commission_backfill}
)
