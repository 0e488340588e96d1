-- The commission of the day before the run.
SELECT * FROM ${commission_backfill} WHERE cycle_date = DATE '2024-12-31'
