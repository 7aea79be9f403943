"""Review score prediction from features available at purchase time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, mode

from tillsight.ml.base import Learner
from tillsight.ml.boosting import BoostedClassifier, BoostedRegressor
from tillsight.ml.forest import ForestClassifier
from tillsight.operators import metrics, orders, quality, satisfaction, statistics
from tillsight.operators.joins import append_scalar_columns, union_with_source_name
from tillsight.operators.orders import REVIEW_CATEGORIES, REVIEW_FEATURES
from tillsight.plans.delivery import (
    delivery_dataset,
    delivery_train_test,
    store_delivery_dataset,
)
from tillsight.plans.modeling import (
    TrainTestSplit,
    impute_and_store_medians,
    fit_and_store,
    read_split,
    split_labels,
    write_split,
)
from tillsight.plans.order_features import (
    delivered_and_reviewed_orders,
    reviewed_orders,
)
from tillsight.plans.stages import Run, stage
from tillsight.session import map_concurrently, run_concurrently
from tillsight.sources.scratch import materialize
from tillsight.sources.store import COMPRESSION
from tillsight.warehouse import open_warehouse

SCORE_COLUMN = "review_score"
FOREST = ForestClassifier(trees=250, max_depth=14, min_leaf_rows=5)
BOOSTING = BoostedClassifier(
    iterations=150, learning_rate=0.03, max_depth=2, min_leaf_rows=10, row_share=0.8
)
ORDINAL_BOOSTING = BoostedRegressor(
    iterations=200,
    learning_rate=0.03,
    max_depth=3,
    min_leaf_rows=10,
    row_share=0.8,
    huber_quantile=0.9,
)
CANDIDATE_MODELS = {
    "random_forest_classifier": FOREST,
    "gradient_boosting_classifier": BOOSTING,
    "ordinal_gradient_boosting": ORDINAL_BOOSTING,
}


@stage
def review_dataset(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Build one row per reviewed order with its features and a single score, and write summary tables."""
    reviewed = reviewed_orders(open_warehouse(spark, source, whole_rows=True))
    return _store_review_dataset(run, materialize(reviewed, COMPRESSION))


def _store_review_dataset(run: Run, reviewed: DataFrame) -> DataFrame:
    # Orders with out-of-range scores still contribute to the imputation medians.
    imputed = impute_and_store_medians(
        run, "review", reviewed, REVIEW_FEATURES, REVIEW_CATEGORIES
    )
    dataset = run.write("review_dataset", orders.filter_valid_scores(imputed))
    quality.require_unique(dataset, "order_id")
    run.write_all(
        {
            "review_dataset_summary": statistics.dataset_summary(
                dataset, avg(SCORE_COLUMN).alias("mean_review_score")
            ),
            "review_score_distribution": statistics.value_counts(dataset, SCORE_COLUMN),
        }
    )
    return dataset


@stage
def review_train_test(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Split the review dataset by time and encode its four categorical features, fitting on the training set."""
    return write_split(
        run,
        "review",
        review_dataset(spark, source, run),
        REVIEW_CATEGORIES,
        [SCORE_COLUMN],
    )


def load_review_split(spark: SparkSession, source: str, run: Run) -> TrainTestSplit:
    """Load the train/test split for the review models, building it first if needed."""
    review_train_test(spark, source, run)
    return read_split(run, "review", REVIEW_FEATURES)


def store_delivery_and_review_datasets(
    spark: SparkSession, source: str, run: Run
) -> None:
    """Build the delivery and review datasets from one order line aggregation, unless either stage has started."""
    if not (run.has_begun(delivery_dataset) or run.has_begun(review_dataset)):
        delivered, reviewed = delivered_and_reviewed_orders(
            open_warehouse(spark, source, whole_rows=True)
        )
        run_concurrently(
            spark,
            lambda: run.once(
                "delivery_dataset", lambda: store_delivery_dataset(run, delivered)
            ),
            lambda: run.once(
                "review_dataset", lambda: _store_review_dataset(run, reviewed)
            ),
        )


@stage
def train_test_label_summary(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Summarize label distribution, date range and balanced class weights for the delivery and review splits."""
    store_delivery_and_review_datasets(spark, source, run)
    run.all(source, delivery_train_test, review_train_test)
    summaries = {
        name: run.read(f"{name}_split_labels") for name in ("delivery", "review")
    }
    return run.write(
        "train_test_label_summary", union_with_source_name(summaries, "dataset")
    )


def _rate(run: Run, name: str, predictions: DataFrame, model_family: str) -> DataFrame:
    """Write the confusion matrix and per-class report for the test predictions, and return their metrics."""
    confusion_matrix = run.write(
        f"{name}_confusion", satisfaction.score_confusion(predictions)
    )
    run.write(f"{name}_classes", metrics.class_report(confusion_matrix))
    return satisfaction.model_result(confusion_matrix, model_family)


@stage
def review_baseline(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Evaluate the majority-class baseline (the most frequent training score) on the test set."""
    if run.has_finished(review_train_test):
        split = load_review_split(spark, source, run)
    elif run.has_finished(review_dataset):
        split = split_labels(review_dataset(spark, source, run), SCORE_COLUMN)
    else:
        split = split_labels(
            orders.filter_valid_scores(reviewed_orders(open_warehouse(spark, source))),
            SCORE_COLUMN,
        )
    majority_class = lit(
        split.train.agg(mode(SCORE_COLUMN, deterministic=True)).first()[0]
    ).cast("int")
    predictions = split.test.withColumn("prediction", majority_class).filter(
        majority_class.isNotNull()
    )
    test_metrics = _rate(
        run, "review_baseline", satisfaction.score_predictions(predictions), "baseline"
    )
    baseline = test_metrics.filter(col("test_orders") > 0).select(
        lit("review_score_classification").alias("problem"),
        lit("majority_baseline").alias("model"),
        majority_class.alias("majority_class"),
        "*",
    )
    return run.write("review_baseline", baseline)


def _predict_scores(
    run: Run, name: str, learner: Learner, split: TrainTestSplit, without: list[str]
) -> DataFrame:
    model = fit_and_store(run, name, learner, split.train, split.problem(SCORE_COLUMN))
    return run.write(
        name, satisfaction.score_predictions(model.predict(split.test)).drop(*without)
    )


@stage
def review_score_forest(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict test set review scores with the final model, a class-balanced random forest."""
    name = "review_score_forest"
    split = load_review_split(spark, source, run)
    predictions = _predict_scores(
        run, name, FOREST, split, without=["continuous_predicted_score"]
    )
    baseline = review_baseline(spark, source, run).select(
        col("macro_f1").alias("baseline_macro_f1"),
        col("balanced_accuracy").alias("baseline_balanced_accuracy"),
    )
    run.write(
        f"{name}_metrics",
        append_scalar_columns(
            _rate(run, name, predictions, "classification"), baseline
        ),
    )
    return predictions


@stage
def review_feature_importance(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Rank the final review model's features by normalized impurity-based importance."""
    was_trained = not review_score_forest(spark, source, run).isEmpty()
    return run.write(
        "review_feature_importance",
        run.read("review_score_forest_importance").filter(lit(was_trained)),
    )


@stage
def review_score_boosting(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict test set review scores with class-balanced multiclass gradient-boosted trees."""
    name = "review_score_boosting"
    split = load_review_split(spark, source, run)
    predictions = _predict_scores(
        run,
        name,
        BOOSTING,
        split,
        without=["continuous_predicted_score", "exact_match"],
    )
    run.write(f"{name}_metrics", _rate(run, name, predictions, "classification"))
    return predictions


@stage
def review_score_ordinal(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Predict test set review scores with gradient-boosted regression, rounding to the nearest valid score."""
    name = "review_score_ordinal"
    split = load_review_split(spark, source, run)
    predictions = _predict_scores(
        run, name, ORDINAL_BOOSTING, split, without=["exact_match"]
    )
    run.write(f"{name}_metrics", _rate(run, name, predictions, "ordinal_regression"))
    return predictions


@stage
def review_model_validation(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Compare the three models on a validation set of the latest training orders, keeping the test set held out."""
    split = load_review_split(spark, source, run)

    def validate_model(name: str) -> DataFrame:
        predictions = (
            CANDIDATE_MODELS[name]
            .fit(split.core, split.problem(SCORE_COLUMN))
            .predict(split.validation)
        )
        confusion_matrix = satisfaction.score_confusion(
            satisfaction.score_predictions(predictions)
        )
        return run.write(f"review_validation_{name}", confusion_matrix)

    confusion_matrices = dict(
        zip(CANDIDATE_MODELS, map_concurrently(spark, validate_model, CANDIDATE_MODELS))
    )
    return run.write(
        "review_model_validation", satisfaction.select_model(confusion_matrices)
    )


@stage
def review_model_comparison(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Compare the saved test metrics of the baseline and the three models."""
    # Write the split first so the baseline does not have to join orders and order lines again.
    review_train_test(spark, source, run)
    run.all(
        source,
        review_baseline,
        review_score_forest,
        review_score_boosting,
        review_score_ordinal,
    )
    metrics_by_model = {
        ("majority_baseline", "baseline"): run.read("review_baseline"),
        ("random_forest", "classification"): run.read("review_score_forest_metrics"),
        ("gradient_boosting", "classification"): run.read(
            "review_score_boosting_metrics"
        ),
        ("gradient_boosting_regression", "ordinal_regression"): run.read(
            "review_score_ordinal_metrics"
        ),
    }
    return run.write(
        "review_model_comparison", satisfaction.compare_models(metrics_by_model)
    )


@stage
def review_model_report(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Build a one-row report of the selected model, the random forest's test metrics and the baseline."""
    validation, _ = run.all(source, review_model_validation, review_score_forest)
    report = satisfaction.model_report(
        validation, run.read("review_score_forest_metrics")
    )
    return run.write("review_model_report", report)
