-- The clustering features of every customer as standard scores.
SELECT
    customer_id,
    coalesce((recency - avg(recency) OVER ())
        / nullif(stddev_pop(recency) OVER (), 0), 0) AS recency_scaled,
    coalesce((monetary - avg(monetary) OVER ())
        / nullif(stddev_pop(monetary) OVER (), 0), 0) AS monetary_scaled,
    coalesce((total_items - avg(total_items) OVER ())
        / nullif(stddev_pop(total_items) OVER (), 0), 0) AS total_items_scaled,
    coalesce((total_freight - avg(total_freight) OVER ())
        / nullif(stddev_pop(total_freight) OVER (), 0), 0) AS total_freight_scaled,
    coalesce((unique_products - avg(unique_products) OVER ())
        / nullif(stddev_pop(unique_products) OVER (), 0), 0) AS unique_products_scaled,
    coalesce((unique_sellers - avg(unique_sellers) OVER ())
        / nullif(stddev_pop(unique_sellers) OVER (), 0), 0) AS unique_sellers_scaled,
    coalesce((average_review_score - avg(average_review_score) OVER ())
        / nullif(stddev_pop(average_review_score) OVER (), 0), 0) AS average_review_score_scaled,
    coalesce((payment_count - avg(payment_count) OVER ())
        / nullif(stddev_pop(payment_count) OVER (), 0), 0) AS payment_count_scaled,
    coalesce((average_payment_value - avg(average_payment_value) OVER ())
        / nullif(stddev_pop(average_payment_value) OVER (), 0), 0) AS average_payment_value_scaled,
    coalesce((max_installments - avg(max_installments) OVER ())
        / nullif(stddev_pop(max_installments) OVER (), 0), 0) AS max_installments_scaled
FROM customer_features
