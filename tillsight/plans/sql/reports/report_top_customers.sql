-- The ten persons, per address, with the highest sales.
SELECT
    row_number() OVER (
        ORDER BY round(sum(price), 2) DESC NULLS LAST, customer_unique_id, customer_city, customer_state
    )::INT AS sales_rank,
    customer_unique_id,
    customer_city,
    customer_state,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_unique_id, customer_city, customer_state
QUALIFY sales_rank <= 10
