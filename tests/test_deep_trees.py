"""Tests that deep trees match greedy trees fitted to their bootstrap samples, regardless of row partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from tillsight.ml import deep_trees, splitting
from tillsight.ml.histograms import Bins
from tillsight.ml.splitting import BootstrapSample, Splitter


@pytest.mark.parametrize("class_weights", [(), (0.5, 1.0, 3.0)])
def test_every_node_selects_best_split_among_sampled_features(class_weights):
    rng = np.random.default_rng(2)
    bins = Bins([range(6), range(9)], [0, 3])
    values = np.column_stack([rng.integers(size, size=500) for size in bins.sizes])
    features = np.column_stack([values[:, :2], values[:, 3:] == [1, 2, 3]])
    labels = (values[:, 0] // 3 + values[:, 3] + rng.integers(2, size=500)) % 3
    draw_counts = rng.integers(1, 4, size=500)
    targets = np.eye(3)[labels] if class_weights else labels[:, None]
    weights = draw_counts * (np.array(class_weights)[labels] if class_weights else 1)
    splitter = Splitter(
        bins, class_weights, max_depth=7, min_leaf_rows=4, tried=3, seed=1
    )
    levels = splitter.finish(
        BootstrapSample(bins.encode(values), labels, draw_counts),
        np.array([1]),
        np.array([500]),
    )
    nodes = {
        key: fields
        for keys, *split_arrays, predictions in levels
        for key, *fields in zip(keys, *split_arrays, predictions.T)
    }

    def weighted_mean(mask):
        return np.average(targets[mask], axis=0, weights=weights[mask])

    def impurity(mask):
        return weights[mask] @ ((targets[mask] - weighted_mean(mask)) ** 2).sum(axis=1)

    def split_gain(mask, right_mask):
        children = mask & ~right_mask, mask & right_mask
        return (
            impurity(mask) - sum(map(impurity, children))
            if min(draw_counts[child].sum() for child in children) >= 4
            else 0
        )

    def check_subtree(key, mask):
        split, gain, prediction = nodes.pop(key)
        sampled_features = (
            splitter.draw_features(np.array([key]))[0][0] if key < 2**7 else []
        )
        best_gain = max(
            (
                split_gain(mask, features[:, feature] > threshold)
                for feature in sampled_features
                for threshold in range(9)
            ),
            default=0,
        )
        assert (gain, *prediction) == pytest.approx(
            (best_gain, *weighted_mean(mask)), abs=1e-9
        )
        if split >= 0:
            right_mask = (
                features[:, splitter.feature[split]] > splitter.threshold[split]
            )
            assert split_gain(mask, right_mask) == pytest.approx(best_gain)
            check_subtree(2 * key, mask & ~right_mask)
            check_subtree(2 * key + 1, mask & right_mask)

    assert len(nodes) > 40
    check_subtree(1, np.ones(500, bool))
    assert not nodes


def test_trees_draw_independent_bootstrap_samples_from_all_rows():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 100_000)
    block = (np.zeros((1, len(hashes))), hashes, hashes)
    splitter = Splitter(Bins([[0]], []), (), 7, 1, 1, seed=1)
    draw_counts = np.array(
        [
            deep_trees.TopTree(tree << 32 | 1, []).route(block, splitter, [])[0].draws
            for tree in range(4)
        ]
    )
    assert draw_counts.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(draw_counts) == pytest.approx(np.eye(4), abs=0.03)


@pytest.mark.parametrize("class_weights", [(), (0.5, 1.0, 3.0)])
@pytest.mark.parametrize("large_rows", [1, 40, 1_000])
def test_histograms_match_reference_for_large_and_small_nodes(
    monkeypatch, class_weights, large_rows
):
    monkeypatch.setattr(splitting, "LARGE_NODE_ROWS", large_rows)
    rng = np.random.default_rng(4)
    bins = Bins([range(6)], [200])
    node_sizes = np.array([100, 3, 0, 40, 39, 118])
    codes = np.array(
        [rng.integers(size, size=300, dtype=np.uint8) for size in bins.sizes]
    )
    labels = rng.integers(3, size=300, dtype=np.int8)
    draw_counts = rng.integers(1, 4, size=300)
    labels = labels if class_weights else labels / 4
    row_indices = rng.permutation(300)
    column_mask = rng.random((2, 6)) < 0.8
    actual = Splitter(bins, class_weights, 7, 1, 1, seed=1).histograms(
        BootstrapSample(codes, labels, draw_counts),
        row_indices,
        node_sizes,
        column_mask,
    )
    stats = (
        draw_counts * (labels == np.arange(3)[:, None])
        if class_weights
        else [draw_counts, draw_counts * labels]
    )
    for column, size in enumerate(bins.sizes):
        expected = np.zeros((len(stats), len(node_sizes), size))
        for sums, stat in zip(expected, stats):
            np.add.at(
                sums,
                (np.repeat(np.arange(6), node_sizes), codes[column, row_indices]),
                stat[row_indices],
            )
        assert np.array_equal(actual[column], expected[:, column_mask[column]])


def test_large_node_aggregates_multiple_columns_in_one_pass(monkeypatch):
    rng = np.random.default_rng(5)
    bins = Bins([range(6), range(9)], [3])
    rows_per_pass = []
    real_bincount = np.bincount
    codes = np.array(
        [rng.integers(size, size=2_000, dtype=np.uint8) for size in bins.sizes]
    )
    sample = BootstrapSample(
        codes,
        rng.integers(2, size=2_000, dtype=np.int8),
        rng.integers(1, 4, size=2_000),
    )
    splitter = Splitter(bins, (1.0, 2.0), 7, 1, 1, seed=1)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: rows_per_pass.append(len(indices))
        or real_bincount(indices, *args),
    )
    actual = splitter.histograms(
        sample, np.arange(2_000), np.array([2_000]), np.ones((3, 1), bool)
    )
    assert sum(rows_per_pass) == 2_000
    for column, label in np.ndindex(3, 2):
        assert np.array_equal(
            actual[column][label, 0],
            real_bincount(codes[column], sample.draws * (sample.labels == label)),
        )
