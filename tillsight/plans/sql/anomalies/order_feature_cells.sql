-- One row per order and anomaly feature, marking whether all of the order's features are usable.
SELECT
    *,
    feature LIKE '%ratio' AS is_ratio,
    bool_and(coalesce(isfinite(amount) AND (amount >= 0 OR is_ratio), false)) OVER (PARTITION BY order_id) AS is_valid
FROM (
    SELECT
        order_id,
        order_purchase_timestamp,
        order_status,
        unnest([
            'item_count', 'unique_products', 'unique_sellers', 'total_price', 'total_freight', 'total_order_value',
            'average_price', 'average_freight', 'payment_count', 'total_payment_value', 'max_installments',
            'average_installments', 'freight_ratio', 'payment_to_order_ratio', 'average_item_value'
        ]) AS feature,
        unnest([
            item_count, unique_products, unique_sellers, total_price, total_freight, total_order_value,
            average_price, average_freight, payment_count, total_payment_value, max_installments,
            average_installments, freight_ratio, payment_to_order_ratio, average_item_value
        ]) AS amount
    FROM order_anomaly_dataset
)
