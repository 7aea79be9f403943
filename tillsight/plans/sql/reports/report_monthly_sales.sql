-- Totals per month of purchase.
SELECT
    order_year AS year,
    order_month AS month,
    monthname(order_date) AS month_name,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    round(sum(total_item_value), 2)::DOUBLE AS total_item_value,
    count(*) AS total_items,
    count(DISTINCT order_id) AS total_orders
FROM sales_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
