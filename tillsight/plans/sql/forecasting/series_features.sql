-- Forecasting features of the gap-filled series of all sales and of each category.
SELECT
    kind,
    series,
    date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    monthname(date) AS month_name,
    * EXCLUDE (kind, series, date),
    lag(total_sales, 1) OVER history AS lag_1_sales,
    lag(total_sales, 2) OVER history AS lag_2_sales,
    lag(total_sales, 3) OVER history AS lag_3_sales,
    avg(total_sales) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3_sales,
    avg(total_sales) OVER (history ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_6_sales,
    lag_1_sales / nullif(lag_2_sales, 0) - 1 AS lag_1_sales_growth,
    lag(total_orders) OVER history AS lag_1_orders,
    lag(total_items) OVER history AS lag_1_items,
    lag(active_customers) OVER history AS lag_1_customers,
    quarter(date)::INT AS quarter,
    CASE WHEN month(date) % 6 = 0 THEN 0 ELSE sin(2 * pi() * month(date) / 12) END AS month_sin,
    CASE WHEN month(date) % 6 = 3 THEN 0 ELSE cos(2 * pi() * month(date) / 12) END AS month_cos
FROM (
    SELECT
        kind,
        series,
        date,
        coalesce(total_sales, 0) AS total_sales,
        coalesce(total_freight, 0) AS total_freight,
        coalesce(total_item_value, 0) AS total_item_value,
        coalesce(total_items, 0) AS total_items,
        coalesce(total_orders, 0) AS total_orders,
        coalesce(active_customers, 0) AS active_customers
    FROM (
        SELECT kind, series, unnest(generate_series(since, until, INTERVAL 1 MONTH))::DATE AS date
        FROM (
            SELECT kind, series, min(date) AS since, max(max(date)) OVER (PARTITION BY kind) AS until
            FROM monthly_series
            WHERE kind <> 'seller'
            GROUP BY kind, series
        )
    )
    LEFT JOIN monthly_series USING (kind, series, date)
)
WINDOW history AS (PARTITION BY kind, series ORDER BY date)
QUALIFY row_number() OVER history > 6
