-- Each exported customer once.
SELECT DISTINCT * FROM raw_customers
