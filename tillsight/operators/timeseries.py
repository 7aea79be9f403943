"""Monthly sales time series: gap filling, forecasting features, anomaly detection and naive forecasts.

``by`` lists the key columns that identify each series. A series has at most one row per calendar
month, so window partitions stay small regardless of order volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    percentile,
    quarter,
    sequence,
    signum,
    sin,
    stddev_samp,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tillsight.functions.dates import month_columns
from tillsight.functions.money import decimal_sum
from tillsight.functions.numbers import TOLERANCE, exceeds, snap_to_zero
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.metrics import is_top_ranked, selection_status
from tillsight.operators.sales import (
    ORDER_CONTEXT_COLUMNS,
    amount_totals,
    order_totals,
    volume_totals,
)
from tillsight.operators.star import CATEGORY_COLUMN, coalesce_unknown

MEASURES = [
    "total_sales",
    "total_freight",
    "total_item_value",
    "total_items",
    "total_orders",
    "active_customers",
]
FEATURES = [
    "lag_1_sales",
    "lag_2_sales",
    "lag_3_sales",
    "rolling_3_sales",
    "rolling_6_sales",
    "lag_1_sales_growth",
    "lag_1_orders",
    "lag_1_items",
    "lag_1_customers",
    "quarter",
    "month_sin",
    "month_cos",
]
CALENDAR_COLUMNS = ["date", "year", "month", "month_name"]
HISTORY_MONTHS = 6
NAIVE_MODEL = "Naive Baseline"


def _explode_month_range(start: Column | str, end: Column | str) -> Column:
    return explode(sequence(start, end, expr("INTERVAL 1 MONTH")))


def _with_order_month(df: DataFrame) -> DataFrame:
    return df.filter(col("order_date").isNotNull()).withColumn(
        "date", trunc("order_date", "month")
    )


def monthly_series(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate unrounded measures for each month with sales lines. Unknown customer IDs must be null."""
    amounts = [
        total.cast("double").alias(name) for name, total in amount_totals().items()
    ]
    active_customers = count_distinct("customer_id").alias("active_customers")
    monthly_df = (
        _with_order_month(totals)
        .groupBy(*by, "date")
        .agg(*amounts, *volume_totals(), active_customers)
    )
    return monthly_df.withColumns(month_columns("date")).select(
        *by, *CALENDAR_COLUMNS, *MEASURES
    )


def category_series(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a monthly series per ``product_category``. Multi-category orders count once in each category."""
    categories = products.select(
        "product_id", coalesce_unknown(CATEGORY_COLUMN).alias("product_category")
    )
    totals = order_totals(
        skew_aware_join(lines, categories, "product_id"),
        "product_category",
        *ORDER_CONTEXT_COLUMNS,
    )
    return monthly_series(totals, ["product_category"])


def sales_series(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only the ``total_sales`` of ``monthly_series``, avoiding distinct order and customer counts."""
    return (
        _with_order_month(lines)
        .groupBy(*by, "date")
        .agg(decimal_sum("price").cast("double").alias("total_sales"))
    )


def seller_series(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Compute monthly ``total_sales`` for each known seller."""
    return sales_series(lines, ["seller_id"]).join(
        sellers.select("seller_id"), "seller_id"
    )


def missing_months(series: DataFrame) -> DataFrame:
    """Return the months missing between the first and last month of a series."""
    next_date = lead("date").over(Window.orderBy("date"))
    gaps = series.select(
        add_months("date", 1).alias("since"), add_months(next_date, -1).alias("until")
    )
    missing_df = gaps.filter(col("since") <= col("until")).select(
        _explode_month_range("since", "until").alias("date")
    )
    return missing_df.withColumns(month_columns("date")).drop("month_name")


def fill_missing_months(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Zero-fill missing months and measures, from each series' first month to the latest month of any series."""
    next_date = lead("date").over(Window.partitionBy(*by).orderBy("date"))
    range_end = coalesce(add_months(next_date, -1), series.agg(F.max("date")).scalar())
    ranges_df = series.withColumn("until", range_end).withColumnRenamed("date", "since")
    monthly_df = ranges_df.withColumn("date", _explode_month_range("since", "until"))
    is_observed = col("date") == col("since")
    measures = {
        name: zeroifnull(when(is_observed, col(name)))
        for name in MEASURES
        if name in series.columns
    }
    return monthly_df.withColumns(measures | month_columns("date")).select(
        *by, *CALENDAR_COLUMNS, *measures
    )


def _with_history_features(
    series: DataFrame, columns: dict[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps, add feature columns and keep the rows with at least six months of history."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("date"))
    monthly_df = fill_missing_months(series, by).withColumns(
        columns | {"position": row_number}
    )
    return monthly_df.filter(col("position") > HISTORY_MONTHS).drop("position")


def with_previous_sales(series: DataFrame) -> DataFrame:
    """Return the same months as ``sales_features`` with ``lag_1_sales``, the only feature a naive forecast needs."""
    return _with_history_features(
        series, {"lag_1_sales": F.lag("total_sales").over(Window.orderBy("date"))}
    )


def sales_features(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build lag, rolling mean, growth and seasonality features for rows with at least six months of history.

    To avoid target leakage, no feature uses sales from the current month or later.
    """
    date_window = Window.partitionBy(*by).orderBy("date")

    def lag(column: str, months: int = 1) -> Column:
        return F.lag(column, months).over(date_window)

    def rolling_mean(months: int) -> Column:
        return snap_to_zero(
            avg("total_sales").over(date_window.rowsBetween(-months, -1))
        )

    angle = 2 * math.pi * col("month") / 12
    features = {
        "lag_1_sales": lag("total_sales"),
        "lag_2_sales": lag("total_sales", 2),
        "lag_3_sales": lag("total_sales", 3),
        "rolling_3_sales": rolling_mean(3),
        "rolling_6_sales": rolling_mean(HISTORY_MONTHS),
        "lag_1_sales_growth": snap_to_zero(
            try_divide(lag("total_sales"), lag("total_sales", 2)) - 1
        ),
        "lag_1_orders": lag("total_orders"),
        "lag_1_items": lag("total_items"),
        "lag_1_customers": lag("active_customers"),
        "quarter": quarter("date"),
        "month_sin": snap_to_zero(sin(angle)),
        "month_cos": snap_to_zero(cos(angle)),
    }
    return _with_history_features(series, features, by)


def detect_sales_anomalies(
    series: DataFrame,
    by: Sequence[str] = (),
    z_threshold: float = 2,
    iqr_multiplier: float = 1.5,
    change_threshold: float = 80,
) -> DataFrame:
    """Flag anomalous months by z-score, the IQR rule and percentage change from the previous row.

    Gaps are not filled, and months with null sales are dropped. A change from 0 is treated as infinite.
    """
    series_window = Window.partitionBy(*by)
    sales = col("total_sales")
    previous_sales = F.lag(sales).over(series_window.orderBy("date"))
    change_from_zero = when(sales != 0, signum(sales) * math.inf)
    pct_change = when(previous_sales == 0, change_from_zero).otherwise(
        100 * (try_divide(sales, previous_sales) - 1)
    )
    z_score = try_divide(
        sales - avg(sales).over(series_window), stddev_samp(sales).over(series_window)
    )
    q1, q3 = (
        percentile(sales, quantile).over(series_window) for quantile in (0.25, 0.75)
    )
    scored_df = series.filter(sales.isNotNull()).select(
        *by,
        "date",
        sales,
        snap_to_zero(pct_change).alias("sales_change_pct"),
        snap_to_zero(z_score).alias("z_score"),
        exceeds(F.abs(z_score), z_threshold).alias("anomaly_zscore"),
        exceeds(greatest(q1 - sales, sales - q3), iqr_multiplier * (q3 - q1)).alias(
            "anomaly_iqr"
        ),
        exceeds(F.abs(pct_change), change_threshold).alias("anomaly_mom"),
    )
    is_outlier = col("anomaly_zscore") | col("anomaly_iqr")
    is_extreme_change = col("anomaly_mom")
    anomaly_type = (
        when(is_outlier & ~is_extreme_change, "Statistical Anomaly")
        .when(
            col("sales_change_pct") <= TOLERANCE - change_threshold,
            "Extreme Sales Drop",
        )
        .when(
            col("sales_change_pct") >= change_threshold - TOLERANCE,
            "Extreme Sales Increase",
        )
        .otherwise("Normal")
    )
    return scored_df.withColumns(
        {"is_anomaly": is_outlier | is_extreme_change, "anomaly_type": anomaly_type}
    )


def with_anomaly_flags(features: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Join anomaly flags onto the features by month. Unmatched months, such as filled gaps, default to normal."""
    flags_df = anomalies.select(
        "date", "sales_change_pct", "is_anomaly", "anomaly_type"
    )
    joined_df = features.join(flags_df, "date", "left").fillna(
        {"is_anomaly": False, "anomaly_type": "Normal"}
    )
    return joined_df.withColumn("anomaly_flag", col("is_anomaly").cast("int"))


def split_holdout(
    features: DataFrame, holdout_months: int
) -> tuple[DataFrame, DataFrame]:
    """Split gap-free series into training and test sets, holding out the last ``holdout_months`` months."""
    last_month = features.agg(F.max("date")).first()[0]
    is_holdout = col("date") > add_months(lit(last_month), -holdout_months)
    return features.filter(~is_holdout), features.filter(is_holdout)


def naive_forecast(features: DataFrame) -> DataFrame:
    """Forecast each historical month using the previous month's sales."""
    error = col("total_sales") - col("lag_1_sales")
    return features.select(
        "date",
        "total_sales",
        col("lag_1_sales").alias("forecast_sales"),
        error.alias("forecast_error"),
        F.abs(error).alias("absolute_error"),
        lit("Historical").alias("forecast_status"),
    )


def future_forecast(series: DataFrame, horizon_months: int = 6) -> DataFrame:
    """Carry the latest month's sales forward over the forecast horizon, even if that month is incomplete."""
    latest_df = series.orderBy(desc("date")).limit(1)
    return latest_df.select(
        _explode_month_range(
            add_months("date", 1), add_months("date", horizon_months)
        ).alias("forecast_date"),
        col("total_sales").alias("forecast_sales"),
        lit(NAIVE_MODEL).alias("forecast_method"),
        lit("Future").alias("forecast_status"),
    )


def compare_with_naive(metrics_df: DataFrame) -> DataFrame:
    """Compare each model's metrics with the naive baseline's MAE and flag the best. The baseline wins ties."""
    is_naive = col("model") == NAIVE_MODEL
    baseline_mae = F.max(when(is_naive, col("mae"))).over(Window.partitionBy())
    return metrics_df.select(
        "model",
        col("row_count").alias("test_months"),
        "mae",
        "rmse",
        "smape",
        baseline_mae.alias("baseline_mae"),
        (100 * try_divide(col("mae") - baseline_mae, baseline_mae)).alias(
            "mae_change_vs_baseline"
        ),
        is_top_ranked("mae", is_naive.desc()).alias("is_best"),
    )


def select_forecaster(fold_metrics: DataFrame) -> DataFrame:
    """Average each model's metrics across folds and select the lowest MAE, breaking ties by model name."""
    model_metrics = fold_metrics.groupBy("model").agg(
        lit("Walk-Forward Validation").alias("validation_method"),
        lit("Monthly Total Sales").alias("target"),
        count("*").alias("folds"),
        *(
            avg(metric).alias(f"average_{metric}")
            for metric in ("mae", "rmse", "smape")
        ),
    )
    return model_metrics.select("*", selection_status("average_mae", "model"))
