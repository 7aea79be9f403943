-- What is known at purchase about the lines of each order.
SELECT
    order_id,
    customer_id,
    order_purchase_timestamp AS purchase_timestamp,
    customer_state,
    first(seller_state ORDER BY order_item_id) FILTER (seller_state IS NOT NULL) AS seller_state,
    first(product_category_name_english ORDER BY order_item_id)
        FILTER (product_category_name_english IS NOT NULL) AS product_category,
    count(*) AS item_count,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS unique_sellers,
    coalesce(sum(price), 0)::DOUBLE AS total_price,
    coalesce(sum(freight_value), 0)::DOUBLE AS total_freight,
    sum(total_item_value)::DOUBLE AS total_order_value,
    avg(price) AS average_price,
    avg(freight_value) AS average_freight,
    avg(product_photos_qty) AS average_product_photos,
    avg(product_weight_g) AS average_product_weight_g,
    max(product_weight_g) AS max_product_weight_g,
    avg(product_length_cm * product_height_cm * product_width_cm) AS average_product_volume_cm3,
    avg(coalesce(seller_state = customer_state, false)::INT) AS same_state_ratio,
    (epoch(order_estimated_delivery_date) - epoch(order_purchase_timestamp)) / 86400 AS estimated_delivery_days,
    CASE WHEN total_price > 0 THEN total_freight / total_price ELSE 0 END AS freight_ratio,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
    hour(order_purchase_timestamp)::INT AS purchase_hour,
    avg(product_name_length) AS average_product_name_length,
    avg(product_description_length) AS average_product_description_length
FROM sales_lines
WHERE order_purchase_timestamp IS NOT NULL AND customer_id IS NOT NULL AND seller_id IS NOT NULL
GROUP BY order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date, customer_state
