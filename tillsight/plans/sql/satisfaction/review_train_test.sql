-- Each order's place in the review split, with categories encoded by their training values.
SELECT
    order_id,
    purchase_timestamp,
    split,
    stage,
    [(known = customer_state)::INT FOR known IN customer_state_levels] AS customer_state_onehot,
    [(known = seller_state)::INT FOR known IN seller_state_levels] AS seller_state_onehot,
    [(known = product_category)::INT FOR known IN product_category_levels] AS product_category_onehot,
    [(known = payment_types)::INT FOR known IN payment_types_levels] AS payment_types_onehot,
    review_score
FROM (
    SELECT
        *,
        (SELECT coalesce(list_sort(list(DISTINCT customer_state)), []) FROM review_split WHERE split = 'train')
            AS customer_state_levels,
        (SELECT coalesce(list_sort(list(DISTINCT seller_state)), []) FROM review_split WHERE split = 'train')
            AS seller_state_levels,
        (SELECT coalesce(list_sort(list(DISTINCT product_category)), []) FROM review_split WHERE split = 'train')
            AS product_category_levels,
        (SELECT coalesce(list_sort(list(DISTINCT payment_types)), []) FROM review_split WHERE split = 'train')
            AS payment_types_levels
    FROM review_split
)
