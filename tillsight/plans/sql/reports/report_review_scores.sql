-- Number and share of reviews per score.
SELECT
    review_score,
    count(*) AS total_reviews,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 12), 2)::DOUBLE AS percentage_of_reviews
FROM raw_reviews
GROUP BY review_score
