-- The ten products with the highest sales.
SELECT
    row_number() OVER (
        ORDER BY round(sum(price), 2) DESC NULLS LAST, product_id, product_category_name_english
    )::INT AS sales_rank,
    product_id,
    product_category_name_english AS product_category,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders
FROM sales_lines
WHERE product_id IS NOT NULL
GROUP BY product_id, product_category_name_english
QUALIFY sales_rank <= 10
