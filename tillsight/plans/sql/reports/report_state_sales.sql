-- Totals per state of the known customers.
SELECT
    customer_state AS state,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
WHERE customer_id IS NOT NULL
GROUP BY ALL
