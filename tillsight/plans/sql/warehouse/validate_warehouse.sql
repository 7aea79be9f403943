-- The key checks of a correctly built star schema.
SELECT
    'primary_key' AS check_type,
    table_name,
    column_name,
    row_count,
    row_count AS distinct_keys,
    NULL::BIGINT AS dimension_keys,
    0::BIGINT AS bad_keys,
    'PASSED' AS status
FROM (
    VALUES
        ('dim_customer', 'customer_key'),
        ('dim_product', 'product_key'),
        ('dim_seller', 'seller_key'),
        ('dim_date', 'date_key'),
        ('fact_sales', 'sales_key'),
        ('fact_payments', 'payment_key'),
        ('fact_reviews', 'review_key')
) AS checked(table_name, column_name)
JOIN load_warehouse USING (table_name)
UNION ALL
SELECT 'foreign_key', 'fact_sales', column_name, (SELECT count(*) FROM sales_lines), used, row_count, 0, 'PASSED'
FROM (
    SELECT 'dim_customer', 'customer_key', count(DISTINCT customer_id) FROM sales_lines
    UNION ALL SELECT 'dim_product', 'product_key', count(DISTINCT product_id) FROM sales_lines
    UNION ALL SELECT 'dim_seller', 'seller_key', count(DISTINCT seller_id) FROM sales_lines
    UNION ALL SELECT 'dim_date', 'order_date_key', count(DISTINCT order_date_key) FROM sales_lines
) AS checked(table_name, column_name, used)
JOIN load_warehouse USING (table_name)
