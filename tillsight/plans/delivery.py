"""Delivery prediction jobs: duration regression and late-delivery classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tillsight.ml.base import Learner
from tillsight.ml.boosting import BoostedRegressor
from tillsight.ml.builtin_boosting import BinaryBoosting
from tillsight.ml.forest import ForestClassifier, ForestRegressor
from tillsight.ml.storage import load_model
from tillsight.operators import delivery, metrics, quality, statistics
from tillsight.operators.joins import union_with_source_name
from tillsight.operators.orders import DELIVERY_CATEGORIES, DELIVERY_FEATURES
from tillsight.operators.quantiles import exact_median
from tillsight.plans.modeling import (
    MODEL_FOLDER,
    TrainTestSplit,
    impute_and_store_medians,
    fit_and_store,
    read_split,
    split_labels,
    write_split,
)
from tillsight.plans.order_features import delivered_orders
from tillsight.plans.stages import Run, stage
from tillsight.session import map_concurrently
from tillsight.sources.scratch import materialize
from tillsight.sources.store import COMPRESSION
from tillsight.warehouse import open_warehouse

DURATION = "delivery_days"
IS_LATE = "late_delivery_flag"
DURATION_FOREST = ForestRegressor(trees=300, max_depth=15, min_leaf_rows=2)
DURATION_BOOSTING = BoostedRegressor(
    iterations=200, learning_rate=0.03, max_depth=3, min_leaf_rows=5, huber_quantile=0.9
)
LATE_FOREST = ForestClassifier(trees=300, max_depth=12, min_leaf_rows=3)
LATE_BOOSTING = BinaryBoosting(
    iterations=150, learning_rate=0.03, max_depth=2, min_leaf_rows=10, row_share=0.8
)
LATE_CLASSIFIERS = {"random_forest": LATE_FOREST, "gradient_boosting": LATE_BOOSTING}
DEFAULT_THRESHOLD = 0.5
FINAL_THRESHOLD = 0.61


@stage
def delivery_promise_accuracy(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Evaluate estimated against actual delivery times for each customer state."""
    warehouse = open_warehouse(spark, source)
    return run.write(
        "delivery_promise_accuracy",
        delivery.evaluate_delivery_estimates(warehouse.orders, warehouse.customers),
    )


@stage
def delivery_dataset(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Build one row per delivered order with its features, duration and late flag, and write a summary table."""
    delivered_df = delivered_orders(open_warehouse(spark, source, whole_rows=True))
    return store_delivery_dataset(run, materialize(delivered_df, COMPRESSION))


def store_delivery_dataset(run: Run, delivered_df: DataFrame) -> DataFrame:
    """Write the ``delivery_dataset`` tables from materialized delivered orders."""
    imputed_df = impute_and_store_medians(
        run, "delivery", delivered_df, DELIVERY_FEATURES, DELIVERY_CATEGORIES
    )
    dataset = run.write("delivery_dataset", imputed_df)
    summary = statistics.dataset_summary(
        dataset,
        avg(DURATION).alias("mean_delivery_days"),
        lit(exact_median(dataset, DURATION))
        .cast("double")
        .alias("median_delivery_days"),
        avg(IS_LATE).alias("late_rate"),
    )
    run.write("delivery_dataset_summary", summary)
    return dataset


@stage
def delivery_train_test(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Split the delivery dataset chronologically and one-hot encode customer states using training set levels."""
    dataset = delivery_dataset(spark, source, run)
    return write_split(
        run, "delivery", dataset, DELIVERY_CATEGORIES, [DURATION, IS_LATE]
    )


def load_delivery_split(spark: SparkSession, source: str, run: Run) -> TrainTestSplit:
    """Load the train/test split for the delivery models, building it first if needed."""
    delivery_train_test(spark, source, run)
    return read_split(run, "delivery", DELIVERY_FEATURES)


@stage
def delivery_baselines(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Evaluate constant predictions on the test set as baselines for the models."""
    if run.has_finished(delivery_train_test):
        split = load_delivery_split(spark, source, run)
    elif run.has_finished(delivery_dataset):
        split = split_labels(delivery_dataset(spark, source, run), DURATION, IS_LATE)
    else:
        split = split_labels(
            delivered_orders(open_warehouse(spark, source)), DURATION, IS_LATE
        )
    return run.write(
        "delivery_baselines", delivery.evaluate_baselines(split.train, split.test)
    )


def _predict_duration(
    run: Run, name: str, learner: Learner, split: TrainTestSplit
) -> DataFrame:
    model = fit_and_store(run, name, learner, split.train, split.problem(DURATION))
    predictions = run.write(
        name, model.predict(split.test).select("order_id", *delivery.duration_columns())
    )
    train_median = lit(exact_median(split.train, DURATION))
    metrics_df = metrics.regression_metrics(
        predictions,
        "actual_delivery_days",
        "predicted_delivery_days",
        baseline=train_median,
    )
    run.write(f"{name}_metrics", metrics_df)
    return predictions


@stage
def delivery_days_forest(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict delivery durations for the test set with a random forest."""
    return _predict_duration(
        run,
        "delivery_days_forest",
        DURATION_FOREST,
        load_delivery_split(spark, source, run),
    )


@stage
def delivery_days_boosting(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict delivery durations for the test set with outlier-robust gradient boosting (Huber loss)."""
    return _predict_duration(
        run,
        "delivery_days_boosting",
        DURATION_BOOSTING,
        load_delivery_split(spark, source, run),
    )


@stage
def delivery_feature_importance(
    spark: SparkSession, source: str, run: Run
) -> DataFrame:
    """Rank the boosted delivery model's features by importance (share of total error reduction)."""
    delivery_days_boosting(spark, source, run)
    return run.write(
        "delivery_feature_importance", run.read("delivery_days_boosting_importance")
    )


@stage
def delivery_risk_scoring(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Score the test set with the saved boosted model and assign late-delivery risk bands."""
    delivery_days_boosting(spark, source, run)
    model = load_model(spark, run.path(MODEL_FOLDER, "delivery_days_boosting"))
    split = load_delivery_split(spark, source, run)
    risk_scores = run.write(
        "delivery_risk_scoring", delivery.late_risk(model.predict(split.test))
    )
    if not split.train.isEmpty():
        quality.require_exactly_one_match(split.test, risk_scores, "order_id")
    run.write("delivery_risk_bands", statistics.value_counts(risk_scores, "risk_band"))
    return risk_scores


@stage
def delivery_model_report(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Report evaluation metrics for the selected delivery model and its late-delivery risk scores."""
    return run.write(
        "delivery_model_report",
        delivery.model_report(delivery_risk_scoring(spark, source, run)),
    )


def _classify_lateness(
    run: Run,
    name: str,
    learner: Learner,
    split: TrainTestSplit,
    **extra_thresholds: float,
) -> DataFrame:
    thresholds = {"predicted_late_delivery": DEFAULT_THRESHOLD, **extra_thresholds}
    model = fit_and_store(run, name, learner, split.train, split.problem(IS_LATE))
    predictions = run.write(
        name, delivery.late_predictions(model.predict(split.test), **thresholds)
    )
    run.write(
        f"{name}_metrics", delivery.late_metrics(predictions, list(thresholds.values()))
    )
    return predictions


@stage
def late_delivery_forest(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict late test orders with a class-balanced random forest, at the default and final thresholds."""
    split = load_delivery_split(spark, source, run)
    return _classify_lateness(
        run,
        "late_delivery_forest",
        LATE_FOREST,
        split,
        predicted_late_final=FINAL_THRESHOLD,
    )


@stage
def late_delivery_boosting(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict late test orders with class-balanced gradient boosting."""
    return _classify_lateness(
        run,
        "late_delivery_boosting",
        LATE_BOOSTING,
        load_delivery_split(spark, source, run),
    )


@stage
def late_delivery_results(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Combine the test metrics of both late-delivery classifiers, including the forest at its final threshold."""
    run.all(source, late_delivery_forest, late_delivery_boosting)
    forest_metrics = run.read("late_delivery_forest_metrics")
    is_final = col("threshold") == FINAL_THRESHOLD
    metrics_by_model = {
        "random_forest": forest_metrics.filter(~is_final),
        "gradient_boosting": run.read("late_delivery_boosting_metrics"),
        "random_forest_final": forest_metrics.filter(is_final),
    }
    combined_df = union_with_source_name(metrics_by_model, "model").withColumnRenamed(
        "row_count", "test_orders"
    )
    return run.write("late_delivery_results", combined_df)


@stage
def late_delivery_class_report(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Report support, precision, recall and F1 per class (on-time, late) for each late-delivery classifier."""
    metrics_df = late_delivery_results(spark, source, run)
    return run.write(
        "late_delivery_class_report",
        metrics.binary_class_report(metrics_df, IS_LATE, "model", "threshold"),
    )


@stage
def late_delivery_threshold_tuning(
    spark: SparkSession, source: str, run: Run
) -> DataFrame:
    """Tune each classifier's threshold for F1 on the validation set (latest training orders) to avoid test leakage."""
    split = load_delivery_split(spark, source, run)

    def tune_threshold(name: str) -> DataFrame:
        model = LATE_CLASSIFIERS[name].fit(split.core, split.problem(IS_LATE))
        predictions = run.write(
            f"late_validation_{name}",
            delivery.late_predictions(model.predict(split.validation)),
        )
        return delivery.select_best_threshold(predictions)

    best_thresholds = dict(
        zip(LATE_CLASSIFIERS, map_concurrently(spark, tune_threshold, LATE_CLASSIFIERS))
    )
    return run.write(
        "late_delivery_threshold_tuning",
        union_with_source_name(best_thresholds, "model"),
    )
