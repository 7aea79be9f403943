-- Headline figures over all sales lines.
SELECT
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS active_customers,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
