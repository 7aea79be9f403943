-- Keys on both sides of each relationship between exports, and how many child keys lack a parent.
SELECT *, CASE WHEN orphan_keys > 0 THEN 'FAILED' ELSE 'PASSED' END AS status
FROM (
    SELECT 'raw_orders', 'customer_id', 'raw_customers', count(*), count(DISTINCT customer_id),
        (SELECT count(DISTINCT customer_id) FROM raw_customers),
        (SELECT count(DISTINCT customer_id)
            FROM raw_orders ANTI JOIN raw_customers USING (customer_id))
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', 'order_id', 'raw_orders', count(*), count(DISTINCT order_id),
        (SELECT count(DISTINCT order_id) FROM raw_orders),
        (SELECT count(DISTINCT order_id)
            FROM raw_order_items ANTI JOIN raw_orders USING (order_id))
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'product_id', 'raw_products', count(*), count(DISTINCT product_id),
        (SELECT count(DISTINCT product_id) FROM raw_products),
        (SELECT count(DISTINCT product_id)
            FROM raw_order_items ANTI JOIN raw_products USING (product_id))
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'seller_id', 'raw_sellers', count(*), count(DISTINCT seller_id),
        (SELECT count(DISTINCT seller_id) FROM raw_sellers),
        (SELECT count(DISTINCT seller_id)
            FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id))
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_payments', 'order_id', 'raw_orders', count(*), count(DISTINCT order_id),
        (SELECT count(DISTINCT order_id) FROM raw_orders),
        (SELECT count(DISTINCT order_id)
            FROM raw_payments ANTI JOIN raw_orders USING (order_id))
    FROM raw_payments
    UNION ALL
    SELECT 'raw_reviews', 'order_id', 'raw_orders', count(*), count(DISTINCT order_id),
        (SELECT count(DISTINCT order_id) FROM raw_orders),
        (SELECT count(DISTINCT order_id)
            FROM raw_reviews ANTI JOIN raw_orders USING (order_id))
    FROM raw_reviews
    UNION ALL
    SELECT 'raw_translation', 'product_category_name', 'raw_products', count(*), count(DISTINCT product_category_name),
        (SELECT count(DISTINCT product_category_name) FROM raw_products),
        (SELECT count(DISTINCT product_category_name)
            FROM raw_translation ANTI JOIN raw_products USING (product_category_name))
    FROM raw_translation
) AS checks(child_table, key_column, parent_table, child_rows, child_keys, parent_keys, orphan_keys)
