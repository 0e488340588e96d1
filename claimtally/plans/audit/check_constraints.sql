-- The rows that break each constraint.
SELECT *
FROM (VALUES
    ('promises', 'ptp_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT ptp_id) FROM promises)),
    ('payments', 'payment_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT payment_id) FROM payments)),
    ('matters', 'matter_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT matter_id) FROM matters)),
    ('ownership', 'ownership_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT ownership_id) FROM ownership)),
    ('ownership', 'payment_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT payment_id) FROM ownership)),
    ('ownership_history', 'history_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT history_id) FROM ownership_history)),
    ('error_log', 'error_log_id', 'duplicate_key',
     (SELECT count(*) - count(DISTINCT error_log_id) FROM error_log)),
    ('promises', 'matter_id', 'not_null',
     (SELECT count(*) FROM promises WHERE matter_id IS NULL)),
    ('promises', 'ptp_ts', 'not_null',
     (SELECT count(*) FROM promises WHERE ptp_ts IS NULL)),
    ('promises', 'user_id', 'not_null',
     (SELECT count(*) FROM promises WHERE user_id IS NULL)),
    ('payments', 'matter_id', 'not_null',
     (SELECT count(*) FROM payments WHERE matter_id IS NULL)),
    ('payments', 'client_id', 'not_null',
     (SELECT count(*) FROM payments WHERE client_id IS NULL)),
    ('payments', 'payment_ts', 'not_null',
     (SELECT count(*) FROM payments WHERE payment_ts IS NULL)),
    ('payments', 'amount', 'not_null',
     (SELECT count(*) FROM payments WHERE amount IS NULL)),
    ('arrangements', 'is_active', 'not_null',
     (SELECT count(*) FROM arrangements WHERE is_active IS NULL)),
    ('rates', 'rate', 'not_null',
     (SELECT count(*) FROM rates WHERE rate IS NULL)),
    ('promises', 'payment_method', 'max_length',
     (SELECT count(*) FROM promises WHERE length(payment_method) > 100)),
    ('ownership', 'payment_method', 'max_length',
     (SELECT count(*) FROM ownership WHERE length(payment_method) > 100)),
    ('ownership_history', 'reason', 'max_length',
     (SELECT count(*) FROM ownership_history WHERE length(reason) > 255)),
    ('error_log', 'payment_method', 'max_length',
     (SELECT count(*) FROM error_log WHERE length(payment_method) > 50)),
    ('error_log', 'error_message', 'max_length',
     (SELECT count(*) FROM error_log WHERE length(error_message) > 4000))
) AS checks (table_name, column_name, check_name, n_rows)
