"""Delivery model evaluation: constant baselines, delivery estimate accuracy, risk bands and the model report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from tillsight.functions.dates import days_between
from tillsight.operators import metrics
from tillsight.operators.joins import skew_aware_join, append_scalar_columns, union_all
from tillsight.operators.quantiles import exact_median, with_group_median
from tillsight.sources.scratch import materialize

DURATION_PROBLEM = "delivery_time_regression"
# Inclusive upper bound of each band, in days by which the predicted duration exceeds the delivery estimate.
RISK_BANDS = {"On Time Risk": 0, "Low Late Risk": 2, "Moderate Late Risk": 5}
HIGHEST_RISK_BAND = "High Late Risk"


def _model_id_columns(problem: str, model: str) -> list[Column]:
    return [lit(problem).alias("problem"), lit(model).alias("model")]


def evaluate_baselines(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Evaluate three constant baselines on the test set: the training median, the training mean and 'not late'."""
    median = exact_median(train_df, "delivery_days")
    mean = train_df.agg(avg("delivery_days")).first()[0]
    if median is None:
        test_df = test_df.limit(0)

    def evaluate_constant(model: str, days: float | None) -> DataFrame:
        scored_df = test_df.select(
            *_model_id_columns(DURATION_PROBLEM, model),
            lit(days).cast("double").alias("prediction"),
            "*",
        )
        return metrics.regression_metrics(
            scored_df, "delivery_days", "prediction", ["problem", "model", "prediction"]
        )

    majority_df = test_df.groupBy(
        *_model_id_columns("late_delivery_classification", "majority_baseline")
    ).agg(
        count("*").alias("row_count"),
        avg(1 - col("late_delivery_flag")).alias("accuracy"),
        *(lit(0.0).alias(name) for name in ("prediction", "precision", "recall", "f1")),
    )
    metrics_df = union_all(
        [
            evaluate_constant("median_baseline", median),
            evaluate_constant("mean_baseline", mean),
            majority_df,
        ]
    )
    metric_cols = [
        "prediction",
        "mae",
        "rmse",
        "smape",
        "accuracy",
        "precision",
        "recall",
        "f1",
    ]
    return metrics_df.select(
        "problem", "model", col("row_count").alias("test_orders"), *metric_cols
    )


def evaluate_delivery_estimates(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Evaluate the estimated delivery duration against a median baseline for each customer state."""
    promised_days = days_between(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    ).alias("promised_days")
    delivered_df = (
        orders.filter(col("delivery_days") >= 0)
        .select("customer_id", "delivery_days", promised_days)
        .dropna()
    )
    joined_df = skew_aware_join(
        delivered_df, customers.select("customer_id", "customer_state"), "customer_id"
    ).drop("customer_id")
    by = ["customer_state"]
    with_median_df = with_group_median(
        materialize(joined_df), "delivery_days", by, "median_days"
    )
    metrics_df = metrics.regression_metrics(
        with_median_df, "delivery_days", "promised_days", by, col("median_days")
    )
    return metrics_df.withColumnRenamed("row_count", "order_count")


def duration_columns() -> list[Column]:
    """Return the actual duration, predicted duration and absolute error columns for scored orders."""
    return [
        col("delivery_days").alias("actual_delivery_days"),
        col("prediction").alias("predicted_delivery_days"),
        F.abs(col("delivery_days") - col("prediction")).alias("absolute_error_days"),
    ]


def risk_columns() -> list[Column]:
    """Return the risk score (predicted minus estimated delivery days) and risk band columns for scored orders."""
    delay_days = col("prediction") - col("estimated_delivery_days")
    band_cases = (
        when(delay_days <= upper_bound, band)
        for band, upper_bound in RISK_BANDS.items()
    )
    band = coalesce(*band_cases, when(delay_days.isNotNull(), HIGHEST_RISK_BAND))
    return [delay_days.alias("delivery_risk_score"), band.alias("risk_band")]


def late_risk(scored_df: DataFrame) -> DataFrame:
    """Return each order's ``risk_columns`` alongside its actual delivery outcome."""
    risk_score, risk_band = risk_columns()
    return scored_df.select(
        "order_id",
        "purchase_timestamp",
        "estimated_delivery_days",
        *duration_columns(),
        risk_score,
        col("late_delivery_flag").alias("actual_late_delivery"),
        when(risk_score > 0, 1).otherwise(0).alias("predicted_late_delivery"),
        risk_band,
    )


def late_probability() -> Column:
    """Return the classifier's predicted probability that an order is late."""
    return zeroifnull(try_element_at("probability", lit(1))).alias(
        "late_delivery_probability"
    )


def late_predictions(scored_df: DataFrame, **thresholds: float) -> DataFrame:
    """Return each order's ``late_probability`` and a 0/1 prediction column for each named threshold."""
    return scored_df.select(
        "order_id",
        col("late_delivery_flag").alias("actual_late_delivery"),
        late_probability(),
        *(
            (late_probability() >= threshold).cast("int").alias(name)
            for name, threshold in thresholds.items()
        ),
    )


def late_metrics(predictions: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts, rates and ranking metrics for ``late_predictions``, one row per threshold."""
    exploded_df = predictions.withColumn("threshold", explode(lit(list(thresholds))))
    flagged_df = exploded_df.withColumn(
        "flag", (col("late_delivery_probability") >= col("threshold")).cast("int")
    )
    metrics_df = metrics.binary_metrics(
        flagged_df,
        "actual_late_delivery",
        "flag",
        "late_delivery_probability",
        ["threshold"],
    )
    return metrics.with_positive_rates(metrics_df)


def select_best_threshold(predictions: DataFrame) -> DataFrame:
    """Return one row with the F1-maximizing threshold and metrics for validation ``late_predictions``."""
    actual_col = "actual_late_delivery"
    probability_col = "late_delivery_probability"
    best_row = (
        metrics.threshold_sweep(predictions, actual_col, probability_col)
        .filter("is_best")
        .first()
    )
    return late_metrics(predictions, [best_row.threshold_pct / 100]).select(
        col("row_count").alias("validation_orders"),
        col("positives").alias("late_orders"),
        col("roc_auc").alias("validation_roc_auc"),
        col("pr_auc").alias("validation_pr_auc"),
        col("threshold").alias("best_threshold"),
        "precision",
        "recall",
        "f1",
    )


def model_report(risk_df: DataFrame) -> DataFrame:
    """Summarize ``late_risk`` in two rows: duration regression metrics and derived risk classification metrics."""
    regression_df = metrics.regression_metrics(
        risk_df, "actual_delivery_days", "predicted_delivery_days"
    )
    binary_df = metrics.binary_metrics(
        risk_df,
        "actual_late_delivery",
        "predicted_late_delivery",
        "delivery_risk_score",
    )
    regression_cols = ["mae", "rmse"]
    binary_cols = ["precision", "recall", "f1", "roc_auc", "pr_auc"]
    metric_dfs = [
        regression_df.select(
            *_model_id_columns(DURATION_PROBLEM, "gradient_boosting"), *regression_cols
        ),
        binary_df.select(
            *_model_id_columns("late_delivery_risk", "regression_derived_risk"),
            *binary_cols,
        ),
    ]
    summary_df = risk_df.agg(
        lit("Selected").alias("status"),
        count("*").alias("test_orders"),
        count_if(col("actual_late_delivery") == 1).alias("late_orders"),
    )
    report_df = append_scalar_columns(union_all(metric_dfs), summary_df)
    return report_df.select(
        "problem", "model", *summary_df.columns, *regression_cols, *binary_cols
    )
