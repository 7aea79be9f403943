-- The ten categories with the highest sales.
SELECT
    row_number() OVER (
        ORDER BY round(sum(price), 2) DESC NULLS LAST, product_category_name_english
    )::INT AS sales_rank,
    coalesce(product_category_name_english, 'Unknown') AS product_category,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
WHERE product_id IS NOT NULL
GROUP BY product_category_name_english
QUALIFY sales_rank <= 10
