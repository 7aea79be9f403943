-- The lines of existing orders with all that is known about them. Unknown ids are null.
SELECT
    item.order_item_id,
    item.price,
    item.freight_value,
    coalesce(item.price, 0) + coalesce(item.freight_value, 0) AS total_item_value,
    strftime(purchase.order_date, '%Y%m%d')::INT AS order_date_key,
    date_trunc('month', purchase.order_date)::DATE AS month_start,
    purchase.* EXCLUDE (customer_id),
    buyer.*,
    product.*,
    seller.*
FROM clean_items AS item
JOIN clean_orders AS purchase ON purchase.order_id = item.order_id
LEFT JOIN clean_customers AS buyer ON buyer.customer_id = purchase.customer_id
LEFT JOIN translated_products AS product ON product.product_id = item.product_id
LEFT JOIN clean_sellers AS seller ON seller.seller_id = item.seller_id
