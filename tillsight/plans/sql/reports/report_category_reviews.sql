-- Reviews of the ten best-selling reviewed categories. Every line is paired with every review of its order.
SELECT
    row_number() OVER (ORDER BY round(sum(price), 2) DESC NULLS LAST, product_category_name_english)::INT AS sales_rank,
    coalesce(product_category_name_english, 'Unknown') AS product_category,
    count(review_id) AS total_reviews,
    round(avg(review_score)::DECIMAL(38, 12), 2)::DOUBLE AS average_review_score,
    round(sum(price), 2)::DOUBLE AS total_sales
FROM sales_lines
LEFT JOIN raw_reviews USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_category_name_english
HAVING total_reviews > 0
QUALIFY sales_rank <= 10
