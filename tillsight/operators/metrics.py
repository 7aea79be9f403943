"""Exact evaluation metrics for any table of predictions. Pass ``by`` for one row per group instead of one overall."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    rint,
    row_number,
    size,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillsight.functions.numbers import ratio_or_zero, snap_to_zero
from tillsight.operators.numbering import with_running_totals
from tillsight.sources.literals import small_table

THRESHOLD_PERCENTS = range(5, 96)


def error_aggregates(actual_col: str, predicted_col: str) -> list[Column]:
    """Return aggregates for ``mae``, ``rmse``, and the percentages ``mape`` and ``smape``, which skip zero divisors."""
    abs_error = F.abs(col(actual_col) - col(predicted_col))
    return [
        avg(abs_error).alias("mae"),
        sqrt(avg(abs_error * abs_error)).alias("rmse"),
        (100 * avg(try_divide(abs_error, F.abs(actual_col)))).alias("mape"),
        (
            200 * avg(try_divide(abs_error, F.abs(actual_col) + F.abs(predicted_col)))
        ).alias("smape"),
    ]


def regression_metrics(
    predictions: DataFrame,
    actual_col: str,
    predicted_col: str,
    by: Sequence[str] = (),
    baseline: Column | None = None,
) -> DataFrame:
    """Compute ``row_count`` and error metrics, plus the MAE improvement over a ``baseline`` prediction if given."""
    aggs = [count("*").alias("row_count"), *error_aggregates(actual_col, predicted_col)]
    if baseline is None:
        return predictions.groupBy(*by).agg(*aggs)
    metrics_df = predictions.groupBy(*by).agg(
        *aggs, avg(F.abs(col(actual_col) - baseline)).alias("baseline_mae")
    )
    improvement = try_divide(col("baseline_mae") - col("mae"), "baseline_mae")
    return metrics_df.withColumn("mae_improvement_pct", 100 * improvement)


def _precision_recall_f1(
    tp: Column, predicted_positives: Column, actual_positives: Column
) -> list[Column]:
    """Compute precision, recall and F1 from counts. Each uses one division, so equal fractions give equal doubles."""
    return [
        ratio_or_zero(tp, predicted_positives).alias("precision"),
        ratio_or_zero(tp, actual_positives).alias("recall"),
        ratio_or_zero(2 * tp, predicted_positives + actual_positives).alias("f1"),
    ]


def binary_metrics(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    score_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts and rates for a 0/1 prediction, plus ROC AUC and average precision for its score.

    Scores are neither rounded nor binned; tied scores get half credit in the ROC AUC.
    """
    is_positive = col(actual_col) == 1
    is_predicted_positive = col(predicted_col) == 1
    conditions = {
        "positives": is_positive,
        "negatives": ~is_positive,
        "hits": is_positive & is_predicted_positive,
        "false_alarms": ~is_positive & is_predicted_positive,
    }
    counts_df = df.groupBy(*by, score_col).agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    curve_df = with_running_totals(
        counts_df, desc(score_col), ["positives", "negatives"], by
    )
    running_tp = col("running_positives")
    running_fp = col("running_negatives")
    concordant_pairs = F.sum(col("negatives") * (running_tp - col("positives") / 2))
    precision_sum = F.sum(col("positives") * (running_tp / (running_tp + running_fp)))
    positives, negatives, tp, fp = (zeroifnull(F.sum(name)) for name in conditions)
    return curve_df.groupBy(*by).agg(
        tp.alias("tp"),
        fp.alias("fp"),
        (positives - tp).alias("fn"),
        (negatives - fp).alias("tn"),
        try_divide(tp + negatives - fp, positives + negatives).alias("accuracy"),
        *_precision_recall_f1(tp, tp + fp, positives),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        ratio_or_zero(precision_sum, positives).alias("pr_auc"),
    )


def binary_class_report(metrics_df: DataFrame, label_col: str, *by: str) -> DataFrame:
    """Unpivot each ``binary_metrics`` row into one row per class (0 and 1), identified by ``label_col``."""
    stack_expr = "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)"
    counts_df = metrics_df.selectExpr(
        *by, f"{stack_expr} AS ({label_col}, support, predicted_count, true_positives)"
    )
    return counts_df.select(
        "*",
        *_precision_recall_f1(
            col("true_positives"), col("predicted_count"), col("support")
        ),
    )


def with_positive_rates(metrics_df: DataFrame) -> DataFrame:
    """Add ``row_count``, ``positives`` and the actual and predicted positive rates to ``binary_metrics`` output."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    row_count = tp + fp + fn + tn
    return metrics_df.withColumns(
        {
            "row_count": row_count,
            "positives": tp + fn,
            "actual_rate": try_divide(tp + fn, row_count),
            "predicted_rate": try_divide(tp + fp, row_count),
        }
    )


def is_top_ranked(*order_by: Column | str) -> Column:
    """Flag the first row in the given sort order. The window is unpartitioned, so use only on small tables."""
    return row_number().over(Window.orderBy(*order_by)) == 1


def selection_status(*order_by: Column | str) -> Column:
    """Return a ``selection_status`` column marking the top-ranked row of a small candidate table as selected."""
    return (
        when(is_top_ranked(*order_by), "Selected")
        .otherwise("Not Selected")
        .alias("selection_status")
    )


def get_selected_candidate(candidates: DataFrame) -> DataFrame:
    """Return the row that ``selection_status`` marked as selected."""
    return candidates.filter(col("selection_status") == "Selected")


def threshold_sweep(
    predictions: DataFrame,
    actual_col: str,
    probability_col: str,
    threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold, and flag the lowest threshold with the best F1.

    Each row is bucketed by the highest whole-percent threshold it meets, and the bucket counts are then
    accumulated in descending threshold order.
    """
    probability = col(probability_col)
    rounded_pct = rint(100 * probability).cast("int")
    bucket = (
        when(probability >= rounded_pct / 100, rounded_pct)
        .otherwise(rounded_pct - 1)
        .alias("threshold_pct")
    )
    counts_df = predictions.groupBy(bucket).agg(
        count("*").alias("rows"), F.sum(actual_col).alias("positives")
    )
    grid_df = small_table(
        predictions.sparkSession,
        [(pct,) for pct in threshold_pcts],
        "threshold_pct int",
    )
    running_window = Window.orderBy(desc("threshold_pct"))
    predicted_positives = F.sum("rows").over(running_window)
    tp = F.sum("positives").over(running_window)
    sweep_df = (
        counts_df.join(grid_df, "threshold_pct", "full")
        .fillna(0, ["rows", "positives"])
        .select(
            "threshold_pct",
            predicted_positives.alias("predicted_late"),
            tp.alias("true_positives"),
            *_precision_recall_f1(
                tp, predicted_positives, F.sum("positives").over(Window.partitionBy())
            ),
        )
    )
    filtered_df = sweep_df.join(grid_df, "threshold_pct", "left_semi")
    return filtered_df.withColumn("is_best", is_top_ranked(desc("f1"), "threshold_pct"))


def confusion_matrix(
    predictions: DataFrame, actual_col: str, predicted_col: str, labels: Sequence[int]
) -> DataFrame:
    """Count orders for every pair of actual and predicted labels, including zero counts."""
    grouped = predictions.groupBy(
        col(actual_col).alias("actual_score"),
        col(predicted_col).alias("predicted_score"),
    )
    grid_df = small_table(
        predictions.sparkSession,
        product(labels, labels),
        "actual_score int, predicted_score int",
    )
    return grid_df.join(
        grouped.agg(count("*").alias("order_count")), grid_df.columns, "left"
    ).fillna(0)


def _with_marginal_totals(matrix_df: DataFrame) -> DataFrame:
    """Add row and column totals to each cell, plus precision, recall and F1 (meaningful only on the diagonal)."""
    totals_df = matrix_df.withColumns(
        {
            "support": F.sum("order_count").over(Window.partitionBy("actual_score")),
            "predicted_count": F.sum("order_count").over(
                Window.partitionBy("predicted_score")
            ),
        }
    )
    return totals_df.select(
        "*",
        *_precision_recall_f1(
            col("order_count"), col("predicted_count"), col("support")
        ),
    )


def class_report(matrix_df: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 for each label of a ``confusion_matrix``."""
    diagonal_df = _with_marginal_totals(matrix_df).filter(
        col("actual_score") == col("predicted_score")
    )
    renamed_df = diagonal_df.withColumnsRenamed(
        {"actual_score": "review_score", "order_count": "true_positives"}
    )
    return renamed_df.select(
        "review_score",
        "support",
        "predicted_count",
        "true_positives",
        "precision",
        "recall",
        "f1",
    )


def multiclass_metrics(matrix_df: DataFrame) -> DataFrame:
    """Compute one row of summary metrics from a ``confusion_matrix`` with ordinal labels.

    Labels absent from both actuals and predictions are excluded from the averages and from kappa's distances.
    """
    actual, predicted, order_count, support = map(
        col, ("actual_score", "predicted_score", "order_count", "support")
    )
    is_diagonal = actual == predicted
    is_observed_label = is_diagonal & (support + col("predicted_count") > 0)
    observed_labels = collect_set(when(is_observed_label, actual)).over(
        Window.partitionBy()
    )

    def label_index(label: Column) -> Column:
        return size(F.filter("labels", lambda other: other < label))

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(order_count * value), F.sum(order_count))

    cells_df = _with_marginal_totals(matrix_df).withColumn("labels", observed_labels)
    cells_df = cells_df.withColumns(
        {"truth": label_index(actual), "guess": label_index(predicted)}
    )
    true_idx = col("truth")
    pred_idx = col("guess")
    expected_mse = (
        weighted_mean(true_idx**2)
        + weighted_mean(pred_idx**2)
        - 2 * weighted_mean(true_idx) * weighted_mean(pred_idx)
    )
    return cells_df.agg(
        F.sum(order_count).alias("order_count"),
        weighted_mean(is_diagonal.cast("int")).alias("accuracy"),
        avg(when(is_diagonal & (support > 0), col("recall"))).alias(
            "balanced_accuracy"
        ),
        avg(when(is_observed_label, col("f1"))).alias("macro_f1"),
        try_divide(
            F.sum(when(is_diagonal, support * col("f1"))), F.sum(order_count)
        ).alias("weighted_f1"),
        weighted_mean(F.abs(actual - predicted)).alias("score_mae"),
        sqrt(weighted_mean((actual - predicted) ** 2)).alias("score_rmse"),
        snap_to_zero(
            1 - try_divide(weighted_mean((true_idx - pred_idx) ** 2), expected_mse)
        ).alias("quadratic_kappa"),
    )
