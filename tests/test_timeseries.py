"""Edge case tests for the monthly time series operators."""

from __future__ import annotations

import datetime
import math

import pytest

from tests.support import column, collect_rows
from tillsight.operators import timeseries


@pytest.fixture
def verdicts(table):
    def detect_anomalies(*sales):
        rows = [
            (datetime.date(2023, month, 1), amount)
            for month, amount in enumerate(sales, start=1)
        ]
        return collect_rows(
            timeseries.detect_sales_anomalies(
                table(rows, "date date, total_sales double")
            ).orderBy("date")
        )

    return detect_anomalies


def test_change_of_exactly_eighty_percent_is_labeled_but_not_flagged(verdicts):
    rows = verdicts(100.1, 180.18, 36.036)
    assert [row["anomaly_type"] for row in rows] == [
        "Normal",
        "Extreme Sales Increase",
        "Extreme Sales Drop",
    ]
    assert not any(row["is_anomaly"] for row in rows)


def test_percent_change_from_zero_is_infinite(verdicts):
    rows = verdicts(0.0, 0.0, 5.0, None, 0.0, -5.0)
    assert [row["sales_change_pct"] for row in rows] == [
        None,
        None,
        math.inf,
        -100,
        -math.inf,
    ]
    assert [row["anomaly_mom"] for row in rows] == [False, False, True, True, True]


def test_outlier_without_extreme_monthly_change_is_statistical_anomaly(verdicts):
    *normal_rows, outlier = verdicts(
        100.0, 101.0, 99.0, 100.0, 102.0, 98.0, 100.0, 150.0
    )
    assert (
        outlier["anomaly_zscore"],
        outlier["anomaly_iqr"],
        outlier["anomaly_type"],
    ) == (True, True, "Statistical Anomaly")
    assert {row["anomaly_type"] for row in normal_rows} == {"Normal"}


@pytest.mark.parametrize("sales", [[0.1], [0.1, 0.1, 0.1]])
def test_z_score_is_null_for_constant_series(verdicts, sales):
    assert {(row["z_score"], row["is_anomaly"]) for row in verdicts(*sales)} == {
        (None, False)
    }


def test_missing_months_are_detected_across_year_boundary(table):
    series_df = table(
        [(datetime.date(2022, 11, 1),), (datetime.date(2023, 2, 1),)], "date date"
    )
    assert column(timeseries.missing_months(series_df), "date") == [
        datetime.date(2022, 12, 1),
        datetime.date(2023, 1, 1),
    ]


def test_ties_resolve_to_baseline_in_comparison_and_alphabetically_in_selection(table):
    rows = [
        (model, 5, 2.0, 2.0, 1.0)
        for model in ("Random Forest", timeseries.NAIVE_MODEL, "Gradient Boosting")
    ]
    metrics_df = table(
        rows, "model string, row_count bigint, mae double, rmse double, smape double"
    )
    assert column(
        timeseries.compare_with_naive(metrics_df).filter("is_best"), "model"
    ) == [timeseries.NAIVE_MODEL]
    selected_df = timeseries.select_forecaster(metrics_df).filter(
        "selection_status = 'Selected'"
    )
    assert column(selected_df, "model") == ["Gradient Boosting"]
