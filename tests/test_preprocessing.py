"""Tests for imputation, scaling, train/test splitting and one-hot encoding."""

from __future__ import annotations

import datetime
import math

import pytest

from tests.support import column, collect_rows
from tillsight.ml.base import Features
from tillsight.operators import preprocessing, statistics
from tillsight.operators.quantiles import exact_medians

ORDERS_SCHEMA = "order_id string, purchase_timestamp timestamp, state string"
NOON = datetime.datetime(2023, 5, 1, 12)


def test_median_imputation_skips_all_null_columns(table):
    df = table([(1, None), (4, None), (None, None)], "some int, none int")
    imputed_df = preprocessing.fill_numeric_nulls(
        df, exact_medians(df, ["some", "none"])
    )
    assert [tuple(row) for row in imputed_df.collect()] == [
        (1, None),
        (4, None),
        (2.5, None),
    ]


def test_standard_scaling_uses_population_stddev(table):
    df = table([(math.inf, 0.1), (4.0, 0.1)], "varying double, constant double")
    scaled_df = preprocessing.with_standard_scores(df, ["varying", "constant"])
    assert (
        column(scaled_df, "varying_scaled"),
        column(scaled_df, "constant_scaled"),
    ) == ([-1, 1], [0, 0])


def test_constant_columns_are_detected_across_partitions(spark):
    df = spark.range(0, 49 * 7, 1, 7).selectExpr("id", "0.1D AS tenth", "1 AS one")
    scaled_df = preprocessing.with_standard_scores(df, ["tenth", "one"])
    assert set(column(scaled_df, "tenth_scaled") + column(scaled_df, "one_scaled")) == {
        0
    }
    correlations = sorted(statistics.correlations(df, ["id", "tenth", "one"]).collect())
    assert correlations == [
        ("id", pytest.approx(1), None, None),
        ("one", *[None] * 3),
        ("tenth", *[None] * 3),
    ]


def test_robust_scaling_preserves_outlier_when_iqr_is_zero(table):
    df = table([(0, 1), (2, 1), (4, 1), (6, 1), (40, 9)], "wide int, narrow int")
    scaling_exprs = preprocessing.robust_scores(
        statistics.describe(df, ["wide", "narrow"])
    )
    scaled_df = df.withColumns(scaling_exprs)
    assert (column(scaled_df, "wide"), column(scaled_df, "narrow")) == (
        [-1, -0.5, 0, 0.5, 9],
        [0, 0, 0, 0, 8],
    )


def test_split_breaks_ties_by_id_and_encodes_only_training_categories(table):
    rows = [(f"o{i}", NOON, state) for i, state in enumerate("babbaca")]
    result = collect_rows(
        preprocessing.split_and_encode(
            table(rows[::-1], ORDERS_SCHEMA), ["state"]
        ).orderBy("order_id")
    )
    assert [row["stage"] for row in result] == ["core"] * 4 + ["validation"] + [
        "test"
    ] * 2
    assert [row["split"] for row in result] == ["train"] * 5 + ["test"] * 2
    assert [row["state_onehot"] for row in result[-4:]] == [
        [0, 1],
        [1, 0],
        [0, 0],
        [1, 0],
    ]


def test_single_order_is_assigned_to_test_split(table):
    (row,) = collect_rows(
        preprocessing.split_and_encode(
            table([("o", NOON, "a")], ORDERS_SCHEMA), ["state"]
        )
    )
    assert (row["split"], row["state_onehot"]) == ("test", [])


def test_high_cardinality_columns_are_encoded_into_sparse_feature_vector(spark):
    category_cols = ["a", "b", "c", "d"]
    df = spark.range(3_000).selectExpr(
        "id", *(f"lpad(id, 4, '0') AS {name}" for name in category_cols)
    )
    levels = preprocessing.collect_category_levels(df, category_cols)
    sample_df = df.filter("id = 2345")
    assert preprocessing.with_one_hot(sample_df, levels).first().d_onehot == [
        int(n == 2345) for n in range(3_000)
    ]
    vector = Features(["id"], levels).with_vector(sample_df).first().features
    assert (vector.size, vector.indices.tolist()) == (
        12_001,
        [0, 2346, 5346, 8346, 11346],
    )
