-- The delivery dataset with each order's split and stage.
SELECT
    * EXCLUDE (place, training),
    CASE WHEN place <= training THEN 'train' ELSE 'test' END AS split,
    CASE WHEN place <= training * 4 // 5 THEN 'core' WHEN place <= training THEN 'validation' ELSE 'test' END AS stage
FROM (
    SELECT *, row_number() OVER (ORDER BY purchase_timestamp, order_id) AS place, count(*) OVER () * 4 // 5 AS training
    FROM delivery_dataset
)
