-- Persons who ordered once against those who came back.
SELECT
    customer_type,
    count(*) AS total_customers,
    sum(sales)::DOUBLE AS total_sales,
    round(avg(sales)::DECIMAL(38, 12), 2)::DOUBLE AS average_customer_sales
FROM (
    SELECT
        CASE count(DISTINCT order_id) WHEN 1 THEN 'One-time Customer' ELSE 'Repeat Customer' END AS customer_type,
        round(sum(price), 2) AS sales
    FROM sales_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_unique_id
)
GROUP BY customer_type
