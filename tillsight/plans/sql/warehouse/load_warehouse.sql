-- The size of each star table.
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM clean_customers
UNION ALL SELECT 'dim_product', count(*) FROM translated_products
UNION ALL SELECT 'dim_seller', count(*) FROM clean_sellers
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_order', count(*) FROM clean_orders
UNION ALL SELECT 'fact_sales', count(*) FROM sales_lines
UNION ALL SELECT 'fact_payments', count(*) FROM clean_payments
UNION ALL SELECT 'fact_reviews', count(*) FROM raw_reviews
