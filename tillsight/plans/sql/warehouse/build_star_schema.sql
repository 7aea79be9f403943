-- The size and key range of each star table.
SELECT table_name, row_count, CASE WHEN row_count > 0 THEN 1::BIGINT END AS min_key, nullif(row_count, 0) AS max_key
FROM load_warehouse
WHERE table_name <> 'dim_date'
UNION ALL
SELECT 'dim_date', count(*), min(date_key), max(date_key) FROM dim_date
