-- Sales per year, with growth over the nearest earlier year that has sales lines.
SELECT
    year,
    sales::DOUBLE AS total_sales,
    total_orders,
    total_items,
    earlier::DOUBLE AS previous_year_sales,
    round((100 * (sales - earlier) / nullif(earlier, 0))::DECIMAL(38, 12), 2)::DOUBLE AS sales_growth_percentage
FROM (
    SELECT
        order_year AS year,
        round(sum(price), 2) AS sales,
        count(DISTINCT order_id) AS total_orders,
        count(*) AS total_items,
        lag(sales) OVER (ORDER BY order_year) AS earlier
    FROM sales_lines
    WHERE order_year IS NOT NULL
    GROUP BY order_year
)
