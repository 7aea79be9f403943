-- Each exported order line once, with exact amounts.
SELECT
    order_id,
    order_item_id,
    product_id,
    seller_id,
    CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(price AS DECIMAL(37, 12)) END AS price,
    CASE WHEN regexp_full_match(freight_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(freight_value AS DECIMAL(37, 12)) END AS freight_value
FROM (SELECT DISTINCT * FROM raw_order_items)
