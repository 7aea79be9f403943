"""Tests comparing evaluation metrics with brute-force reference calculations."""

from __future__ import annotations

import random
from itertools import product
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from tests.support import collect_by_key, collect_single_row, collect_rows
from tillsight.operators import metrics

PREDICTIONS_SCHEMA = "part string, actual int, predicted int, score double"


def test_percentage_errors_skip_zero_denominators(table):
    df = table(
        [(0.0, 0.0), (0.0, 2.0), (4.0, 1.0), (-2.0, -3.0)],
        "actual double, predicted double",
    )
    assert collect_single_row(
        metrics.regression_metrics(df, "actual", "predicted", baseline=lit(1))
    ) == pytest.approx(
        {
            "row_count": 4,
            "mae": 1.5,
            "rmse": 3.5**0.5,
            "mape": 62.5,
            "smape": 120,
            "baseline_mae": 2,
            "mae_improvement_pct": 25,
        }
    )


@pytest.mark.usefixtures("many_partitions")
def test_ranking_metrics_with_tied_scores(table):
    rng = random.Random(2)
    rows = [
        (int(rng.random() < score / 50), float(score))
        for score in rng.choices(range(40), k=400)
    ]
    df = table(
        [("all", actual, int(score > 25), score) for actual, score in rows],
        PREDICTIONS_SCHEMA,
    )
    result = collect_single_row(
        metrics.binary_metrics(df, "actual", "predicted", "score")
    )

    positives, negatives = (
        [score for actual, score in rows if actual == label] for label in (1, 0)
    )
    concordances = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    precisions = [
        mean(actual for actual, score in rows if score >= threshold)
        for threshold in positives
    ]
    tp = sum(score > 25 for score in positives)
    fp = sum(score > 25 for score in negatives)
    assert result == pytest.approx(
        {
            "tp": tp,
            "fp": fp,
            "fn": len(positives) - tp,
            "tn": len(negatives) - fp,
            "accuracy": mean(actual == (score > 25) for actual, score in rows),
            "precision": tp / (tp + fp),
            "recall": tp / len(positives),
            "f1": 2 * tp / (tp + fp + len(positives)),
            "roc_auc": mean(concordances),
            "pr_auc": mean(precisions),
        }
    )


def test_binary_metrics_with_single_class(table):
    df = table(
        [("none", 0, 0, 0.1), ("none", 0, 0, 0.2), ("all", 1, 1, 0.3)],
        PREDICTIONS_SCHEMA,
    )
    result = collect_by_key(
        metrics.binary_metrics(df, "actual", "predicted", "score", by=["part"]), "part"
    )
    metric_names = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"]
    assert [result["none"][name] for name in metric_names] == [1, 0, 0, 0, None, 0]
    assert [result["all"][name] for name in metric_names] == [1, 1, 1, 1, None, 1]


def test_probability_equal_to_threshold_is_predicted_positive(table):
    rows = [
        (int(percent % 7 < percent / 20), percent / 100) for percent in range(101)
    ] + [(1, 0.5699999999)]
    sweep = collect_by_key(
        metrics.threshold_sweep(
            table(rows, "late int, chance double"), "late", "chance"
        ),
        "threshold_pct",
    )
    assert sorted(sweep) == list(range(5, 96))
    for percent, row in sweep.items():
        flagged_labels = [
            late for late, probability in rows if probability >= percent / 100
        ]
        assert (row["predicted_late"], row["true_positives"]) == (
            len(flagged_labels),
            sum(flagged_labels),
        )
        assert row["recall"] == sum(flagged_labels) / sum(late for late, _ in rows)


@pytest.mark.parametrize(("rows", "best"), [([(0, 0.2), (1, 0.9)], 21), ([], 5)])
def test_threshold_sweep_breaks_ties_by_lowest_threshold(table, rows, best):
    sweep = metrics.threshold_sweep(
        table(rows, "late int, chance double"), "late", "chance"
    )
    assert collect_single_row(sweep.filter("is_best"))["threshold_pct"] == best


def test_multiclass_metrics_exclude_unobserved_labels(table):
    rows = [(1, 1), (1, 5), (1, 2), (4, 5), (4, 1), (5, 5), (5, 5), (5, 2)]
    matrix = metrics.confusion_matrix(
        table(rows, "actual int, predicted int"), "actual", "predicted", range(1, 6)
    )
    counts = {
        (cell["actual_score"], cell["predicted_score"]): cell["order_count"]
        for cell in collect_rows(matrix)
    }
    assert counts == {cell: rows.count(cell) for cell in product(range(1, 6), repeat=2)}

    class_metrics = collect_by_key(metrics.class_report(matrix), "review_score")
    assert [class_metrics[score]["f1"] for score in range(1, 6)] == [
        2 / 5,
        0,
        0,
        0,
        4 / 7,
    ]

    label_index = {1: 0, 2: 1, 4: 2, 5: 3}
    observed_disagreement = mean(
        (label_index[actual] - label_index[predicted]) ** 2
        for actual, predicted in rows
    )
    expected_disagreement = mean(
        (label_index[a[0]] - label_index[b[1]]) ** 2 for a, b in product(rows, rows)
    )
    assert collect_single_row(metrics.multiclass_metrics(matrix)) == pytest.approx(
        {
            "order_count": 8,
            "accuracy": 3 / 8,
            "balanced_accuracy": (1 / 3 + 0 + 2 / 3) / 3,
            "macro_f1": (2 / 5 + 4 / 7) / 4,
            "weighted_f1": (3 * 2 / 5 + 3 * 4 / 7) / 8,
            "score_mae": 12 / 8,
            "score_rmse": (36 / 8) ** 0.5,
            "quadratic_kappa": 1 - observed_disagreement / expected_disagreement,
        }
    )


@pytest.mark.parametrize(("rows", "accuracy"), [([(3, 3), (3, 3)], 1), ([], None)])
def test_kappa_is_undefined_with_fewer_than_two_labels(table, rows, accuracy):
    matrix = metrics.confusion_matrix(
        table(rows, "actual int, predicted int"), "actual", "predicted", range(1, 6)
    )
    result = collect_single_row(metrics.multiclass_metrics(matrix))
    assert (result["order_count"], result["accuracy"], result["quadratic_kappa"]) == (
        len(rows),
        accuracy,
        None,
    )
