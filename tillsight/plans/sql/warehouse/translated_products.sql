-- Each exported product once, with its English category.
SELECT
    product_id,
    product_category_name,
    product_category_name_english,
    product_name_lenght AS product_name_length,
    product_description_lenght AS product_description_length,
    product_photos_qty,
    CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g END AS product_weight_g,
    CASE WHEN NOT isnan(product_length_cm) THEN product_length_cm END AS product_length_cm,
    CASE WHEN NOT isnan(product_height_cm) THEN product_height_cm END AS product_height_cm,
    CASE WHEN NOT isnan(product_width_cm) THEN product_width_cm END AS product_width_cm
FROM (SELECT DISTINCT * FROM raw_products)
LEFT JOIN raw_translation USING (product_category_name)
