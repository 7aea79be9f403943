-- Sales of every product category. Products without a category form a group of their own.
WITH categories AS (
    SELECT
        product.product_category_name_english AS name,
        SUM(CAST(sale.price AS DECIMAL(37, 12))) AS sales,
        SUM(CAST(sale.freight_value AS DECIMAL(37, 12))) AS freight,
        COUNT(*) AS total_items,
        COUNT(DISTINCT sale.order_id) AS total_orders
    FROM fact_sales AS sale
    JOIN dim_product AS product USING (product_key)
    GROUP BY ALL
)
SELECT
    COALESCE(name, 'Unknown') AS product_category,
    CAST(ROUND(sales, 2) AS DOUBLE) AS total_sales,
    CAST(ROUND(freight, 2) AS DOUBLE) AS total_freight,
    total_items,
    total_orders
FROM categories
ORDER BY total_sales DESC NULLS LAST;
