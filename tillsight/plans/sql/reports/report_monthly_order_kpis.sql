-- Orders and their value per month of purchase.
SELECT
    order_year AS year,
    order_month AS month,
    monthname(order_date) AS month_name,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items,
    round(sum(price), 2)::DOUBLE AS total_sales,
    round((sum(price) / count(DISTINCT order_id))::DECIMAL(38, 12), 2)::DOUBLE AS average_order_value
FROM sales_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
