-- Each exported order once, with readable times, calendar columns and its delivery duration.
SELECT
    order_id,
    customer_id,
    order_status,
    times[1] AS order_purchase_timestamp,
    times[2] AS order_approved_at,
    times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date,
    times[5] AS order_estimated_delivery_date,
    year(times[1])::INT AS order_year,
    month(times[1])::INT AS order_month,
    quarter(times[1])::INT AS order_quarter,
    times[1]::DATE AS order_date,
    (epoch(times[4]) - epoch(times[1])) / 86400 AS delivery_days
FROM (
    SELECT order_id, customer_id, order_status, [
        CASE WHEN regexp_full_match(given, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND given >= '0001'
            THEN try_strptime(given, '%Y-%m-%d %H:%M:%S') END
        FOR given IN [
            order_purchase_timestamp,
            order_approved_at,
            order_delivered_carrier_date,
            order_delivered_customer_date,
            order_estimated_delivery_date
        ]
    ] AS times
    FROM (SELECT DISTINCT * FROM raw_orders)
)
