-- Mean, shortest and longest delivery time.
SELECT
    round(avg(delivery_days)::DECIMAL(38, 12), 2)::DOUBLE AS average_delivery_days,
    min(delivery_days) AS minimum_delivery_days,
    max(delivery_days) AS maximum_delivery_days,
    count(delivery_days) AS delivered_orders
FROM clean_orders
