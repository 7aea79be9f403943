-- Each order's place in the delivery split, with categories encoded by their training values.
SELECT
    order_id,
    purchase_timestamp,
    split,
    stage,
    [(known = customer_state)::INT FOR known IN customer_state_levels] AS customer_state_onehot,
    delivery_days,
    late_delivery_flag
FROM (
    SELECT
        *,
        (SELECT coalesce(list_sort(list(DISTINCT customer_state)), []) FROM delivery_split WHERE split = 'train')
            AS customer_state_levels
    FROM delivery_split
)
