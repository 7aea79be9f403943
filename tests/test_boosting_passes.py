"""Tests that a boosting pass uses few tasks and that its joint histograms match per-column histograms."""

from __future__ import annotations

import gc

import numpy as np
import pytest
from tillsight.ml import layout
from tillsight.ml.histograms import Bins, build_histograms


@pytest.mark.parametrize(
    ("rows", "tasks"),
    [(0, 1), (20_000, 3), (3_000_000, 12), (20_000_000, 48), (10**9, 2_004)],
)
def test_task_size_grows_before_task_count(rows, tasks):
    assert layout.compute_task_count(rows, enough=12) == tasks
    assert rows / tasks <= layout.MAX_ROWS_PER_TASK


@pytest.mark.parametrize("rows", [1, 300, 40_000])
def test_joint_histograms_match_per_column_histograms(rows):
    rng = np.random.default_rng(rows)
    bins = Bins([range(size) for size in (64, 1, 64, 5, 12)], [0, 3, 5_000])
    codes = np.array(
        [rng.integers(size, size=rows, dtype=np.uint16) for size in bins.sizes]
    )
    nodes, (gradient, hessian) = rng.integers(
        4, size=(2, rows), dtype=np.uint8
    ), rng.integers(9, size=(2, 2, rows))
    expected = np.zeros((3, 2, 4, bins.count))
    for output, column in np.ndindex(2, bins.width):
        for sums, stat in zip(expected, (gradient[output], hessian[output], 1)):
            np.add.at(
                sums[output], (nodes[output], codes[column] + bins.starts[column]), stat
            )
    assert np.array_equal(
        build_histograms(codes, bins, nodes, 4, gradient, hessian), expected
    )


@pytest.mark.parametrize("weight", [2.0**-24, 2.0**26])
def test_row_counts_and_hessians_share_one_pass_for_any_weight(monkeypatch, weight):
    monkeypatch.setattr(
        np, "bincount", lambda *_: pytest.fail("The rows took a sweep of their own")
    )
    codes = np.arange(1_000, dtype=np.uint16)[None] % 2
    ones = np.ones((1, 1_000))
    histograms = build_histograms(
        codes, Bins([[0]], []), np.zeros((1, 1_000), np.uint8), 1, -ones, weight * ones
    )
    assert histograms[:, 0, 0].tolist() == [[-500] * 2, [500 * weight] * 2, [500] * 2]
