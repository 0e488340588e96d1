-- An expression: paid on the promise's day by an immediate method, or well above the earlier level.
(immediate_credit AND payment_ts::DATE = ptp_ts::DATE)
OR (amount >= greatest(1.2 * previous_amount::DECIMAL(28, 2), previous_amount::DECIMAL(28, 2) + 200)) IS TRUE
