"""Tests for data profiling, key integrity checks and data quality assertions."""

from __future__ import annotations

import math

import pytest

from tests.support import collect_by_key, collect_single_row
from tillsight.errors import DataQualityError
from tillsight.operators import quality
from tillsight.operators.quality import Relationship


def test_profile_counts_duplicates_and_null_empty_and_nan_values(table):
    rows = [(None, 1.0)] * 3 + [("", 1.0), (" ", math.nan), ("junk", None)]
    result = collect_by_key(
        quality.profile(table(rows, "` odd.Name` string, size double"), "export"),
        "column_name",
    )
    metric_names = [
        "row_count",
        "column_count",
        "duplicate_rows",
        "missing_count",
        "missing_pct",
    ]
    assert [result[" odd.Name"][name] for name in metric_names] == [6, 2, 2, 4, 66.67]
    assert [result["size"][name] for name in metric_names] == [6, 2, 2, 2, 33.33]


def test_profile_handles_empty_table(table):
    result = collect_single_row(quality.profile(table([], "id string"), "export"))
    assert (result["row_count"], result["duplicate_rows"], result["missing_pct"]) == (
        0,
        0,
        None,
    )


def test_referential_integrity_check_reports_orphans_and_ignores_nulls(table):
    tables = {
        "many": table(
            [(None,), ("a",), ("a",), ("A",), *((f"x{i}",) for i in range(12))],
            "id string",
        ),
        "parent": table([("a",), ("a",), ("b",), (None,)], "key string"),
        "none": table([], "id string"),
    }
    relationships = [
        Relationship(child, "id", "parent", "key") for child in ("many", "none")
    ]
    result = collect_by_key(
        quality.check_relationships(tables, relationships), "child_table"
    )
    metric_names = ["child_rows", "child_keys", "parent_keys", "orphan_keys", "status"]
    assert [result["many"][name] for name in metric_names] == [16, 14, 2, 13, "FAILED"]
    assert [result["none"][name] for name in metric_names] == [0, 0, 2, 0, "PASSED"]
    assert result["many"]["sample_orphans"] == [
        "A",
        "x0",
        "x1",
        "x10",
        "x11",
        "x2",
        "x3",
        "x4",
        "x5",
        "x6",
    ]
    assert result["none"]["sample_orphans"] == []


def test_primary_key_check_fails_on_duplicates_and_nulls(table):
    result = collect_single_row(
        quality.check_primary_key(
            table([(1,), (1,), (None,), (2,)], "key int"), "dimension", "key"
        )
    )
    assert (result["distinct_keys"], result["bad_keys"], result["status"]) == (
        2,
        2,
        "FAILED",
    )


@pytest.mark.parametrize("extra", [("a", 1), ("a", None)])
def test_require_unique_raises_on_duplicate_or_partially_null_key(table, extra):
    rows = [("a", 1), ("a", 2)]
    quality.require_unique(table(rows, "id string, line int"), "id", "line")
    with pytest.raises(DataQualityError):
        quality.require_unique(
            table([*rows, extra], "id string, line int"), "id", "line"
        )


@pytest.mark.parametrize("value", [None, math.nan, -math.inf])
def test_require_finite_raises_on_null_nan_or_infinity(table, value):
    df = table([(1.0, 2.0), (3.0, value)], "good double, bad double")
    quality.require_finite(df, ["good"])
    with pytest.raises(DataQualityError, match="{'bad': 1}"):
        quality.require_finite(df, ["good", "bad"])


@pytest.mark.parametrize("offered", ["acc", "abbcc"])
def test_require_exactly_one_match_raises_on_missing_or_duplicate_match(table, offered):
    left_df = table(zip("aab"), "id string")
    quality.require_exactly_one_match(left_df, table(zip("abcc"), "id string"), "id")
    with pytest.raises(DataQualityError, match="'b'"):
        quality.require_exactly_one_match(
            left_df, table(zip(offered), "id string"), "id"
        )


def test_require_columns_raises_on_missing_column(table):
    with pytest.raises(DataQualityError, match="price"):
        quality.require_columns(table([], "id string"), ["id", "price"])
