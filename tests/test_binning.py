"""Tests for bin edges: exact quantiles over all rows, computed without shuffling or persisting values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tillsight.ml import binning
from tillsight.ml.base import Features


def test_bin_edges_match_quantiles_from_full_sort(spark, monkeypatch):
    rng, n_rows = np.random.default_rng(1), 1_003
    columns = {
        "wide": rng.normal(size=n_rows) * 10.0 ** rng.integers(-300, 300, n_rows),
        "close": 1 + rng.integers(200, size=n_rows) * 2.0**-52,
        "odd": rng.choice(
            [-0.0, 0.0, np.nan, -np.inf, -2.5, np.finfo(float).max], n_rows
        ),
    }
    monkeypatch.setattr(binning, "MERGE_WIDTH", 2)
    bins = binning.compute_quantile_bins(
        spark.createDataFrame(pa.table(columns)).repartition(3),
        Features([*columns]),
        n_rows,
        64,
    )
    for edges, values in zip(bins.edges, columns.values(), strict=True):
        sorted_values = np.sort(np.where(np.isfinite(values), values, 0))
        assert np.array_equal(
            edges, np.unique(sorted_values[np.arange(64) * n_rows // 64])
        )


def test_rare_values_get_own_bins_in_low_cardinality_columns(spark):
    df = spark.range(0, 100, 1, 2).selectExpr("id", "greatest(id, 97) AS few")
    bins = binning.compute_quantile_bins(
        df, Features(["id", "few"]), 100, 4, keep_rare=True
    )
    assert [edges.tolist() for edges in bins.edges] == [[0, 25, 50, 75], [97, 98, 99]]
