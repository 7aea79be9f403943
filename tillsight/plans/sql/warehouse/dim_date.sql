-- Every day from the first purchase to the last.
SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_key,
    full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    weekofyear(full_date)::INT AS week,
    day(full_date)::INT AS day,
    dayname(full_date) AS day_name
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM clean_orders
)
