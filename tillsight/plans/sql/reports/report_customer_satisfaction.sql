-- Mean score and share of positive reviews.
SELECT
    round(avg(review_score)::DECIMAL(38, 12), 2)::DOUBLE AS average_review_score,
    count(*) AS total_reviews,
    count(*) FILTER (review_score >= 4) AS positive_reviews,
    round((100 * positive_reviews / nullif(count(*), 0))::DECIMAL(38, 12), 2)::DOUBLE AS positive_review_percentage
FROM raw_reviews
