-- How many baskets there are, and how many of them hold several products.
SELECT count(*) AS total_orders, count(*) FILTER (products > 1) AS multi_product_orders
FROM (SELECT count(*) AS products FROM order_baskets GROUP BY order_id)
