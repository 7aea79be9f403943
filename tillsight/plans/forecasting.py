"""Sales forecasting jobs: monthly time series, anomaly detection, three forecasters and model selection."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillsight.errors import DataQualityError
from tillsight.functions.numbers import is_finite
from tillsight.ml.base import Features, Learner, TaskSpec
from tillsight.ml.builtin_boosting import SquaredBoosting
from tillsight.ml.forest import ForestRegressor
from tillsight.operators import metrics, statistics, timeseries
from tillsight.operators.joins import append_scalar_columns, union_all
from tillsight.operators.timeseries import NAIVE_MODEL
from tillsight.plans.modeling import fit_and_store
from tillsight.plans.stages import Run, stage
from tillsight.session import map_concurrently
from tillsight.warehouse import open_warehouse

TEST_MONTHS = 5
MIN_TRAINING_MONTHS = 10
FOREST = ForestRegressor(
    trees=300, max_depth=6, min_leaf_rows=2, features_per_split="all"
)
BOOSTING = SquaredBoosting(
    iterations=100, learning_rate=0.05, max_depth=2, min_leaf_rows=2
)
FOREST_MODEL = "Random Forest"
FORECASTERS = {"Gradient Boosting": BOOSTING, FOREST_MODEL: FOREST}
FORECAST_COLUMNS = [
    "date",
    "actual_sales",
    "predicted_sales",
    "error",
    "absolute_error",
]


def _sales_series(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Compute monthly sales once per run, for jobs that need no other measure."""
    name = "monthly_total_sales"
    return run.once(
        name,
        lambda: run.write(
            name, timeseries.sales_series(open_warehouse(spark, source).lines)
        ),
    )


@stage
def monthly_sales_dataset(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Build the monthly sales series for forecasting and anomaly detection."""
    warehouse = open_warehouse(spark, source)
    totals = warehouse.with_known_ids(warehouse.order_totals, "customer_id")
    return run.write("monthly_sales_dataset", timeseries.monthly_series(totals))


@stage
def monthly_sales_statistics(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Compute summary statistics and pairwise correlations for the six monthly measures."""
    series = monthly_sales_dataset(spark, source, run)
    summary = statistics.describe(series, timeseries.MEASURES).withColumnRenamed(
        "value_count", "months"
    )
    correlations = statistics.correlations(series, timeseries.MEASURES)
    return run.write(
        "monthly_sales_statistics", summary.join(correlations, "measure", "left")
    )


@stage
def missing_sales_months(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """List calendar months with no sales lines between the first and last month of the series."""
    return run.write(
        "missing_sales_months",
        timeseries.missing_months(_sales_series(spark, source, run)),
    )


@stage
def sales_features(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Build lag, rolling mean, growth and seasonality features on the gap-filled monthly series."""
    return run.write(
        "sales_features",
        timeseries.sales_features(monthly_sales_dataset(spark, source, run)),
    )


@stage
def sales_anomalies(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Flag anomalous sales months by z-score, the IQR rule and month-over-month change."""
    return run.write(
        "sales_anomalies",
        timeseries.detect_sales_anomalies(_sales_series(spark, source, run)),
    )


@stage
def sales_features_anomaly_aware(
    spark: SparkSession, source: str, run: Run
) -> DataFrame:
    """Add each month's anomaly flags to the forecasting features."""
    features, anomalies = run.all(source, sales_features, sales_anomalies)
    return run.write(
        "sales_features_anomaly_aware",
        timeseries.with_anomaly_flags(features, anomalies),
    )


@stage
def sales_anomaly_type_counts(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Count the months in the forecasting feature table by anomaly type, including normal months."""
    grouped_by_type = sales_features_anomaly_aware(spark, source, run).groupBy(
        "anomaly_type"
    )
    return run.write(
        "sales_anomaly_type_counts",
        grouped_by_type.agg(count("*").alias("month_count")),
    )


@stage
def seller_sales_anomalies(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Detect monthly sales anomalies per seller. Infinite percentage changes are written as null."""
    warehouse = open_warehouse(spark, source)
    anomalies = timeseries.detect_sales_anomalies(
        timeseries.seller_series(warehouse.lines, warehouse.sellers), ["seller_id"]
    )
    pct_change = when(is_finite("sales_change_pct"), col("sales_change_pct"))
    return run.write(
        "seller_sales_anomalies", anomalies.withColumn("sales_change_pct", pct_change)
    )


@stage
def category_sales_features(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Build forecasting features for each product category's monthly series."""
    warehouse = open_warehouse(spark, source)
    lines = warehouse.with_known_ids(warehouse.lines, "customer_id")
    series = run.write(
        "category_monthly_sales", timeseries.category_series(lines, warehouse.products)
    )
    return run.write(
        "category_sales_features",
        timeseries.sales_features(series, ["product_category"]),
    )


@stage
def sales_forecast_naive(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Forecast each historical month using the previous month's sales."""
    features = timeseries.with_previous_sales(_sales_series(spark, source, run))
    return run.write("sales_forecast_naive", timeseries.naive_forecast(features))


@stage
def sales_forecast_future(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Forecast the next six months by carrying the latest month's sales forward."""
    return run.write(
        "sales_forecast_future",
        timeseries.future_forecast(_sales_series(spark, source, run)),
    )


@stage
def sales_forecast_baseline(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Evaluate the naive previous-month baseline on the five-month holdout set."""
    train, test = timeseries.split_holdout(
        timeseries.with_previous_sales(_sales_series(spark, source, run)), TEST_MONTHS
    )
    metric_exprs = metrics.error_aggregates("total_sales", "lag_1_sales")
    summary = append_scalar_columns(
        train.agg(count("*").alias("train_months"), F.max("date").alias("train_end")),
        test.agg(
            count("*").alias("test_months"),
            F.min("date").alias("test_start"),
            *metric_exprs,
        ),
    )
    columns = [
        "train_months",
        "test_months",
        "train_end",
        "test_start",
        "mae",
        "rmse",
        "mape",
    ]
    baseline = run.write("sales_forecast_baseline", summary.select(*columns))
    if not baseline.filter(col("train_end") >= col("test_start")).isEmpty():
        raise DataQualityError("A training month does not precede every test month")
    return baseline


def _forecast_held_out_months(
    run: Run,
    name: str,
    learner: Learner,
    features: DataFrame,
    columns: Sequence[str] = FORECAST_COLUMNS,
    feature_columns: Sequence[str] = timeseries.FEATURES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit on the months before the holdout, then save the model, its holdout predictions and their metrics."""
    train, test = timeseries.split_holdout(features, TEST_MONTHS)
    model = fit_and_store(
        run,
        name,
        learner,
        train,
        TaskSpec(Features(feature_columns), "total_sales", [*by, "date"]),
    )
    error = col("total_sales") - col("prediction")
    column_mapping = {
        "total_sales": "actual_sales",
        "lag_1_sales": "naive_sales",
        "prediction": "predicted_sales",
    }
    scored_df = model.predict(test).withColumns(
        {"error": error, "absolute_error": F.abs(error)}
    )
    predictions = run.write(
        name, scored_df.withColumnsRenamed(column_mapping).select(*columns)
    )
    run.write(
        f"{name}_metrics",
        metrics.regression_metrics(predictions, "actual_sales", "predicted_sales"),
    )
    return predictions


@stage
def sales_forecast_forest(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Forecast the five holdout months with a random forest."""
    return _forecast_held_out_months(
        run, "sales_forecast_forest", FOREST, sales_features(spark, source, run)
    )


@stage
def sales_forecast_boosting(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Forecast the five holdout months with gradient boosting."""
    return _forecast_held_out_months(
        run, "sales_forecast_boosting", BOOSTING, sales_features(spark, source, run)
    )


@stage
def sales_forecast_anomaly_aware(
    spark: SparkSession, source: str, run: Run
) -> DataFrame:
    """Forecast with gradient boosting and the anomaly flag. The flag leaks the target, so this is a what-if analysis."""
    features = sales_features_anomaly_aware(spark, source, run)
    columns = [
        "date",
        "actual_sales",
        "predicted_sales",
        "anomaly_flag",
        "absolute_error",
    ]
    feature_columns = [*timeseries.FEATURES, "anomaly_flag"]
    return _forecast_held_out_months(
        run,
        "sales_forecast_anomaly_aware",
        BOOSTING,
        features,
        columns,
        feature_columns,
    )


@stage
def category_sales_forecast(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Forecast the five holdout months per category with one random forest trained on all categories."""
    features = category_sales_features(spark, source, run)
    columns = [
        "product_category",
        "date",
        "actual_sales",
        "naive_sales",
        "predicted_sales",
        "absolute_error",
    ]
    return _forecast_held_out_months(
        run,
        "category_sales_forecast",
        FOREST,
        features,
        columns,
        by=["product_category"],
    )


def _format_forecasts(
    rows: DataFrame, model_name: str, prediction_column: str
) -> DataFrame:
    sales_columns = col("total_sales").alias("actual_sales"), col(
        prediction_column
    ).alias("predicted_sales")
    return rows.select("date", lit(model_name).alias("model"), *sales_columns)


@stage
def sales_forecast_comparison(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Compare the random forest with the naive baseline on the holdout set. The baseline wins ties."""
    holdout_df = sales_forecast_forest(spark, source, run).join(
        sales_features(spark, source, run), "date"
    )
    naive_df = _format_forecasts(holdout_df, NAIVE_MODEL, "lag_1_sales")
    forest_df = _format_forecasts(holdout_df, FOREST_MODEL, "predicted_sales")
    metrics_df = metrics.regression_metrics(
        naive_df.union(forest_df), "actual_sales", "predicted_sales", by=["model"]
    )
    return run.write(
        "sales_forecast_comparison", timeseries.compare_with_naive(metrics_df)
    )


@stage
def sales_walk_forward(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Run walk-forward validation of three models from the eleventh feature month, training on earlier months only."""
    features = sales_features(spark, source, run)
    folds = features.orderBy("date").offset(MIN_TRAINING_MONTHS)
    task = TaskSpec(Features(timeseries.FEATURES), "total_sales", ["date"])

    def forecast_fold(trial: tuple[datetime.date, str]) -> DataFrame:
        month, name = trial
        model = FORECASTERS[name].fit(features.filter(col("date") < month), task)
        return _format_forecasts(
            model.predict(features.filter(col("date") == month)), name, "prediction"
        )

    test_months = [fold.date for fold in folds.select("date").collect()]
    fold_forecasts = map_concurrently(
        spark,
        forecast_fold,
        [(month, name) for name in FORECASTERS for month in test_months],
    )
    forecasts = union_all(
        [_format_forecasts(folds, NAIVE_MODEL, "lag_1_sales"), *fold_forecasts]
    )
    metrics_df = metrics.regression_metrics(
        forecasts, "actual_sales", "predicted_sales", by=forecasts.columns
    )
    return run.write("sales_walk_forward", metrics_df.drop("row_count", "mape"))


@stage
def sales_forecast_report(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Report mean walk-forward metrics per model and select the model with the lowest MAE."""
    return run.write(
        "sales_forecast_report",
        timeseries.select_forecaster(sales_walk_forward(spark, source, run)),
    )
