-- The ten sellers with the highest sales.
SELECT
    row_number() OVER (
        ORDER BY round(sum(price), 2) DESC NULLS LAST, seller_id, seller_city, seller_state
    )::INT AS sales_rank,
    seller_id,
    seller_city,
    seller_state,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
WHERE seller_id IS NOT NULL
GROUP BY seller_id, seller_city, seller_state
QUALIFY sales_rank <= 10
