-- The anomaly verdict on every month of every series.
SELECT
    kind,
    series,
    date,
    total_sales,
    CASE
        WHEN earlier <> 0 THEN 100 * (total_sales / earlier - 1)
        WHEN earlier = 0 AND total_sales <> 0 THEN sign(total_sales) * 'Infinity'::DOUBLE
    END AS sales_change_pct,
    (total_sales - mean) / nullif(deviation, 0) AS z_score,
    coalesce(abs(z_score) > 2 + 1e-9, false) AS anomaly_zscore,
    total_sales NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS anomaly_iqr,
    coalesce(abs(sales_change_pct) > 80 + 1e-9, false) AS anomaly_mom,
    anomaly_zscore OR anomaly_iqr OR anomaly_mom AS is_anomaly,
    CASE
        WHEN is_anomaly AND NOT anomaly_mom THEN 'Statistical Anomaly'
        WHEN sales_change_pct <= -80 + 1e-9 THEN 'Extreme Sales Drop'
        WHEN sales_change_pct >= 80 - 1e-9 THEN 'Extreme Sales Increase'
        ELSE 'Normal'
    END AS anomaly_type
FROM (
    SELECT
        *,
        lag(total_sales) OVER (whole ORDER BY date) AS earlier,
        avg(total_sales) OVER whole AS mean,
        stddev_samp(total_sales) OVER whole AS deviation,
        quantile_cont(total_sales, 0.25) OVER whole AS q1,
        quantile_cont(total_sales, 0.75) OVER whole AS q3
    FROM monthly_series
    WHERE total_sales IS NOT NULL
    WINDOW whole AS (PARTITION BY kind, series)
)
