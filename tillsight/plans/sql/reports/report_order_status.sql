-- Number and share of orders per status.
SELECT
    order_status,
    count(*) AS total_orders,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 12), 2)::DOUBLE AS percentage_of_orders
FROM clean_orders
GROUP BY order_status
