-- Freight relative to sales and per line.
SELECT
    round(sum(price), 2)::DOUBLE AS total_sales,
    round(sum(freight_value), 2)::DOUBLE AS total_freight,
    round((100 * sum(freight_value) / nullif(sum(price), 0))::DECIMAL(38, 12), 2)::DOUBLE
        AS freight_percentage_of_sales,
    round(avg(freight_value)::DECIMAL(38, 12), 2)::DOUBLE AS average_freight_per_item,
    count(*) AS total_items
FROM sales_lines
