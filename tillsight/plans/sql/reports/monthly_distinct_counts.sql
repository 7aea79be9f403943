-- Exact numbers of distinct ids per month of purchase.
SELECT
    order_year AS year,
    order_month AS month,
    count(*) AS total_items,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_id) AS products,
    count(DISTINCT seller_id) AS sellers
FROM sales_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
