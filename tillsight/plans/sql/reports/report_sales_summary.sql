-- Totals over all sales lines.
SELECT
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    round(sum(total_item_value), 2)::DOUBLE AS total_item_value,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
