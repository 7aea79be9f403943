-- Each exported seller once.
SELECT DISTINCT * FROM raw_sellers
