"""Tests comparing distributed quantiles with NumPy results."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_rows
from tillsight.operators import quantiles

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 0.995, 1]


@pytest.fixture(scope="module")
def values():
    rng, count = np.random.default_rng(3), 60_001
    return {
        "long_tail": rng.lognormal(0, 3, count),
        "one_hot_value": np.where(
            rng.random(count) < 0.6, 7.0, rng.normal(7, 1, count)
        ),
        "few_values": rng.integers(0, 3, count).astype(float),
        "ascending": np.arange(count) - 1e4,
        "constant": np.full(count, -1.5),
    }


@pytest.mark.parametrize("listing_limit", [quantiles.LISTING_LIMIT, 3])
def test_exact_quantiles_with_single_or_multiple_refinement_passes(
    spark, monkeypatch, values, listing_limit
):
    monkeypatch.setattr(quantiles, "LISTING_LIMIT", listing_limit)
    result = quantiles.exact_quantiles(
        spark.createDataFrame(pa.table(values)), list(values), PROBABILITIES
    )
    assert result == {
        name: pytest.approx(np.quantile(samples, PROBABILITIES), rel=1e-9)
        for name, samples in values.items()
    }


@pytest.mark.parametrize("count", [1, 2, 7, 501])
def test_exact_quantiles_on_small_inputs(table, count):
    squares = [float(i**2) for i in range(count)]
    result = quantiles.exact_quantiles(
        table(zip(squares), "square double"), ["square"], PROBABILITIES
    )
    assert result["square"] == pytest.approx(np.quantile(squares, PROBABILITIES))


def test_quantiles_remain_exact_with_low_sketch_accuracy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 20)
    assert quantiles.exact_quantiles(
        spark.range(0, 101, 1, 2), ["id"], [0.13, 0.5, 0.96]
    ) == {"id": [13, 50, 96]}


def test_exact_quantiles_ignore_null_and_nan_but_include_infinities(table):
    rows = [
        (value, None)
        for value in (None, math.nan, -math.inf, 1.0, 4.0, math.inf, math.inf)
    ]
    result = quantiles.exact_quantiles(
        table(rows, "some double, none double"), ["some", "none"], [0, 0.5, 1]
    )
    assert result == {"some": [-math.inf, 4.0, math.inf], "none": [None, None, None]}


@pytest.mark.usefixtures("many_partitions")
def test_group_medians(table):
    groups = {
        "hot": [i % 97 for i in range(900)],
        None: [1, 2],
        "tied": [3, 3, 8, 8],
        "gap": [5, None],
    }
    df = table(
        [(name, value) for name, samples in groups.items() for value in samples],
        "name string, value int",
    )
    rows = collect_rows(quantiles.with_group_median(df, "value", ["name"], "median"))
    assert len(rows) == 908
    expected = {"hot": np.median(groups["hot"]), None: 1.5, "tied": 5.5, "gap": 5}
    assert {(row["name"], row["median"]) for row in rows} == set(expected.items())


def test_approximate_quantiles_are_within_rank_error_bound(spark, values):
    df = spark.createDataFrame(
        pa.table(values | {"absent": pa.nulls(60_001, pa.float64())})
    )
    rows = collect_rows(quantiles.approximate_quantiles(df, df.columns, [1, 50, 99]))
    assert len(rows) == 18
    for row in rows:
        samples = values.get(row["feature"], np.zeros(0))
        assert row["value_count"] == len(samples)
        if not len(samples):
            assert row["approx_value"] is None
            continue
        assert row["approx_value"] in samples
        assert (
            np.mean(samples < row["approx_value"]) <= row["quantile_pct"] / 100 + 0.001
        )
        assert (
            np.mean(samples <= row["approx_value"]) >= row["quantile_pct"] / 100 - 0.001
        )


def test_values_outside_narrow_bracket_are_counted_but_not_collected(
    spark, monkeypatch, capsys
):
    df = spark.range(5_000)
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df), "collect", lambda self: self.explain() or original_collect(self)
    )
    assert quantiles.exact_median(df, "id") == 2_499.5
    collect_list_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "collect_list" in node
    ]
    assert collect_list_nodes and not any(
        "count(" in node for node in collect_list_nodes
    )
