-- Features, duration and lateness of the orders that arrived, with gaps filled.
SELECT
    order_id,
    features.customer_id,
    purchase_timestamp,
    order_delivered_customer_date AS delivered_date,
    order_estimated_delivery_date AS estimated_delivery_date,
    coalesce(customer_state, 'Unknown') AS customer_state,
    item_count,
    unique_products,
    unique_sellers,
    total_price,
    total_freight,
    total_order_value,
    coalesce(average_price, median(average_price) OVER ()) AS average_price,
    coalesce(average_freight, median(average_freight) OVER ()) AS average_freight,
    coalesce(average_product_photos, median(average_product_photos) OVER ()) AS average_product_photos,
    coalesce(average_product_weight_g, median(average_product_weight_g) OVER ()) AS average_product_weight_g,
    coalesce(max_product_weight_g, median(max_product_weight_g) OVER ()) AS max_product_weight_g,
    coalesce(average_product_volume_cm3, median(average_product_volume_cm3) OVER ()) AS average_product_volume_cm3,
    same_state_ratio,
    coalesce(estimated_delivery_days, median(estimated_delivery_days) OVER ()) AS estimated_delivery_days,
    freight_ratio,
    purchase_year,
    purchase_month,
    purchase_dayofweek,
    purchase_hour,
    coalesce(payment_count, median(payment_count) OVER ()) AS payment_count,
    coalesce(total_payment_value, median(total_payment_value) OVER ()) AS total_payment_value,
    coalesce(max_installments, median(max_installments) OVER ()) AS max_installments,
    delivery_days,
    coalesce(delivered_date > estimated_delivery_date, false)::INT AS late_delivery_flag
FROM order_item_features AS features
JOIN clean_orders USING (order_id)
LEFT JOIN order_payment_features USING (order_id)
WHERE delivery_days >= 0
