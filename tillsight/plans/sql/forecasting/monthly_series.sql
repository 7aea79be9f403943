-- Monthly measures of three kinds of series: all sales, each category and each seller.
SELECT
    kind,
    series,
    month_start AS date,
    sum(price)::DOUBLE AS total_sales,
    sum(freight_value)::DOUBLE AS total_freight,
    sum(total_item_value)::DOUBLE AS total_item_value,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT 'all' AS kind, '' AS series, * FROM sales_lines
    UNION ALL
    SELECT 'category', coalesce(product_category_name_english, 'Unknown'), *
    FROM sales_lines WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'seller', seller_id, * FROM sales_lines WHERE seller_id IS NOT NULL
)
WHERE month_start IS NOT NULL
GROUP BY ALL
