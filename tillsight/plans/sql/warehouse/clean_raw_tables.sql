-- Rows and cells that cleaning removes from each export.
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS duplicates_removed, values_nulled
FROM (
    SELECT 'raw_orders', (SELECT count(*) FROM raw_orders), count(*),
        (SELECT count(order_purchase_timestamp)
            + count(order_approved_at)
            + count(order_delivered_carrier_date)
            + count(order_delivered_customer_date)
            + count(order_estimated_delivery_date) FROM (SELECT DISTINCT * FROM raw_orders))
        - (count(order_purchase_timestamp)
            + count(order_approved_at)
            + count(order_delivered_carrier_date)
            + count(order_delivered_customer_date)
            + count(order_estimated_delivery_date))
    FROM clean_orders
    UNION ALL
    SELECT 'raw_order_items', (SELECT count(*) FROM raw_order_items), count(*),
        (SELECT count(price) + count(freight_value) FROM (SELECT DISTINCT * FROM raw_order_items))
        - (count(price) + count(freight_value))
    FROM clean_items
    UNION ALL
    SELECT 'raw_payments', (SELECT count(*) FROM raw_payments), count(*),
        (SELECT count(payment_installments) + count(payment_value) FROM (SELECT DISTINCT * FROM raw_payments))
        - (count(payment_installments) + count(payment_value))
    FROM clean_payments
    UNION ALL
    SELECT 'raw_customers', (SELECT count(*) FROM raw_customers), count(*), 0
    FROM clean_customers
    UNION ALL
    SELECT 'raw_products', (SELECT count(*) FROM raw_products), count(*), 0
    FROM translated_products
    UNION ALL
    SELECT 'raw_sellers', (SELECT count(*) FROM raw_sellers), count(*), 0
    FROM clean_sellers
) AS cleaned(table_name, rows_in, rows_out, values_nulled)
