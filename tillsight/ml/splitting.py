"""Histogram construction and split finding for random forests.

A node key stores the tree ID in its high bits and the node position in its low bits: the root is 1, and position n has
children 2n and 2n + 1. A node's feature subset is derived from its key, and all sums are exact, so the chosen
split does not depend on how the node's rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillsight.ml.histograms import Bins

NODE_POSITION_BITS = 32
NODE_POSITION_MASK = (1 << NODE_POSITION_BITS) - 1
# Nodes with at least this many rows are aggregated individually, as gathering their values costs more than the extra calls.
LARGE_NODE_ROWS = 500
# A large node's joint histogram size is capped by its row count and by this limit, chosen to fit in the CPU cache.
MAX_JOINT_CELLS = 16_384

# Per-column histograms, indexed by statistic, node (only those that may split on the column) and bin.
Histograms = dict[int, np.ndarray]


class BootstrapSample(NamedTuple):
    """Bin codes indexed by column and row, plus each row's label and bootstrap count."""

    codes: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class FittedNodes(NamedTuple):
    """A batch of fitted nodes. A split is a bin index, or -1 for a leaf. Votes are indexed by output and node."""

    keys: np.ndarray
    splits: np.ndarray
    gains: np.ndarray
    votes: np.ndarray


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the left and right child keys as a two-row array."""
    left = keys + (keys & NODE_POSITION_MASK)
    return np.array([left, left + 1])


class Splitter:
    """Finds splits by weighted Gini impurity, or by variance if ``class_weights`` is empty.

    Histogram statistics are per-class row counts for classification, or row counts and label sums for regression.
    """

    def __init__(
        self,
        bins: Bins,
        class_weights: Sequence[float],
        max_depth: int,
        min_leaf_rows: int,
        tried: int,
        seed: int,
    ) -> None:
        self.bins = bins
        self.class_weights = np.array(class_weights)[:, None]
        self.max_depth = max_depth
        self.min_leaf_rows = min_leaf_rows
        self.tried = tried
        self.seed = seed
        self.column = bins.column[:-1]
        code = np.arange(bins.count) - bins.starts[self.column]
        is_categorical = self.column >= len(bins.edges)
        # A split sends a row right if its bin code is in ``(low, high]``.
        bounds = np.maximum(code - is_categorical, 0), np.where(
            is_categorical, code, max(bins.sizes)
        )
        self.low, self.high = np.array(bounds, np.min_scalar_type(max(bins.sizes)))
        is_feature_start = (code > 0) == is_categorical
        self.feature, self.feature_column = (
            is_feature_start.cumsum() - 1,
            self.column[is_feature_start],
        )
        self.threshold = np.concatenate(
            [
                *(np.append(edges, np.inf) for edges in bins.edges),
                code[is_categorical] * 0.0,
            ]
        )

    def scramble(self, keys: np.ndarray) -> np.ndarray:
        """Return SplitMix64 hashes that depend only on the keys and the seed."""
        state = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(
            self.seed % 2**64
        )
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        return state ^ state >> 31

    def draw_features(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's sampled feature subset, and a mask of required columns indexed by column and node."""
        hashes = self.scramble(
            self.scramble(keys)[:, None]
            + np.arange(len(self.feature_column), dtype=np.uint64)
        )
        feature_subsets = np.argpartition(hashes, self.tried - 1)[:, : self.tried]
        column_mask = np.zeros((self.bins.width, len(keys)), bool)
        column_mask[
            self.feature_column[feature_subsets], np.arange(len(keys))[:, None]
        ] = True
        return np.sort(feature_subsets), column_mask

    def histograms(
        self,
        sample: BootstrapSample,
        rows: np.ndarray,
        row_counts: np.ndarray,
        column_mask: np.ndarray,
    ) -> Histograms:
        """Build histograms from a sample. ``rows`` holds row indices grouped by node, with group sizes in ``row_counts``."""
        starts = row_counts.cumsum() - row_counts
        class_count = len(self.class_weights)
        histograms = {}
        labels = sample.labels.take(rows)
        sample_counts = sample.draws.take(rows).astype(float)
        row_stats = (
            [sample_counts] if class_count else [sample_counts, sample_counts * labels]
        )
        is_large = row_counts >= LARGE_NODE_ROWS
        for column in np.flatnonzero(column_mask.any(axis=1)).tolist():
            nodes = np.flatnonzero(column_mask[column])
            codes = sample.codes[column]
            num_bins = self.bins.sizes[column]
            node_sizes = row_counts[nodes] * ~is_large[nodes]
            positions = np.repeat(
                starts[nodes] - node_sizes.cumsum() + node_sizes, node_sizes
            )
            positions += np.arange(len(positions))
            flat_indices, hist_size = (
                np.repeat(np.arange(len(node_sizes)) * num_bins, node_sizes),
                len(node_sizes) * num_bins,
            )
            flat_indices += codes.take(rows.take(positions))
            if class_count:
                flat_indices += labels.take(positions) * np.intp(hist_size)
            stat_hists = [
                np.bincount(
                    flat_indices, stat.take(positions), hist_size * (class_count or 1)
                )
                for stat in row_stats
            ]
            histograms[column] = np.concatenate(stat_hists, dtype=float).reshape(
                -1, len(node_sizes), num_bins
            )
        node_indices = column_mask.cumsum(axis=1) - 1
        for node in np.flatnonzero(is_large).tolist():
            node_slice, columns = (
                slice(starts[node], starts[node] + row_counts[node]),
                np.flatnonzero(column_mask[:, node]).tolist(),
            )
            node_data = (
                rows[node_slice],
                labels[node_slice],
                [stat[node_slice] for stat in row_stats],
            )
            for column, hist in self._sum_node(sample.codes, columns, *node_data):
                histograms[column][:, node_indices[column, node]] = hist
        return histograms

    def _sum_node(
        self,
        codes: np.ndarray,
        columns: list[int],
        rows: np.ndarray,
        labels: np.ndarray,
        row_stats: list[np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield per-column histograms for one large node by marginalizing each column bundle's joint histogram."""
        class_count = len(self.class_weights)
        sizes = self.bins.sizes
        dtype = np.min_scalar_type(
            max(MAX_JOINT_CELLS, (class_count or 1) * max(sizes))
        )
        class_indices = labels.astype(dtype) if class_count else dtype.type(0)
        for bundle in self.bins.bundles(
            min(MAX_JOINT_CELLS, len(rows)) // (class_count or 1), columns
        ):
            flat_indices, hist_size = class_indices, class_count or 1
            for column in bundle:
                flat_indices, hist_size = (
                    flat_indices * sizes[column] + codes[column].take(rows),
                    hist_size * sizes[column],
                )
            joint_hist = np.concatenate(
                [np.bincount(flat_indices, stat, hist_size) for stat in row_stats]
            )
            for column in bundle[:-1]:
                joint_hist = joint_hist.reshape(class_count or 2, sizes[column], -1)
                yield column, np.einsum("abc->ab", joint_hist)
                joint_hist = np.einsum("abc->ac", joint_hist)
            yield bundle[-1], joint_hist.reshape(class_count or 2, -1)

    def _measure(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute row counts, votes and explained sums of squares from ``stats``, indexed by statistic and node."""
        if len(self.class_weights):
            totals = stats * self.class_weights
            row_counts, weight = sum(stats), sum(totals)
        else:
            row_counts = stats[0]
            weight = stats[0]
            totals = stats[1:]
        votes = totals / np.where(weight > 0, weight, 1)
        return row_counts, votes, sum(votes * totals)

    def _candidates(
        self, histograms: Histograms, tried: np.ndarray, column_mask: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each column's candidate splits as node indices, split indices and left-child statistics."""
        columns = self.feature_column[tried]
        for column, hist in histograms.items():
            nodes = np.flatnonzero(column_mask[column])
            start = self.bins.starts[column]
            if column < len(self.bins.edges):
                nonempty_bins = np.flatnonzero(hist.any(axis=0))
                node_indices, code = np.divmod(nonempty_bins, hist.shape[2])
                left_stats = (
                    hist.cumsum(axis=2)
                    .reshape(len(hist), -1)
                    .take(nonempty_bins, axis=1)
                )
            else:
                node_indices, subset_indices = np.nonzero(columns[nodes] == column)
                code = tried[nodes[node_indices], subset_indices] - self.feature[start]
                left_stats = (
                    hist.sum(axis=2)[:, node_indices] - hist[:, node_indices, code]
                )
            yield nodes[node_indices], start + code, left_stats

    def split(
        self,
        keys: np.ndarray,
        histograms: Histograms,
        tried: np.ndarray,
        column_mask: np.ndarray,
    ) -> tuple[FittedNodes, np.ndarray]:
        """Return the fitted nodes followed by their leaf children, and the row counts of splittable children by side."""
        node_stats = np.zeros((len(self.class_weights) or 2, len(keys)))
        for column, hist in histograms.items():
            node_stats[:, column_mask[column]] = hist.sum(axis=2)
        candidate_nodes, candidate_splits, left_stats = map(
            np.hstack, zip(*self._candidates(histograms, tried, column_mask))
        )
        right_stats, (_, votes, parent_scores) = node_stats.take(
            candidate_nodes, axis=1
        ) - left_stats, self._measure(node_stats)
        (left_counts, _, left_scores), (right_counts, _, right_scores) = self._measure(
            left_stats
        ), self._measure(right_stats)
        split_scores = (left_scores + right_scores) * (
            np.minimum(left_counts, right_counts) >= self.min_leaf_rows
        )
        best_scores = np.zeros(len(keys))
        np.maximum.at(best_scores, candidate_nodes, split_scores)
        best = np.flatnonzero(
            split_scores
            == np.where(best_scores > parent_scores * (1 + 1e-12), best_scores, -1)[
                candidate_nodes
            ]
        )
        parents, first_indices = np.unique(candidate_nodes[best], return_index=True)
        best = best[first_indices]
        splits = np.full(len(keys), -1)
        gains = np.zeros(len(keys))
        splits[parents], gains[parents] = (
            candidate_splits[best],
            (best_scores - parent_scores)[parents],
        )

        children = child_keys(keys[parents]).ravel()
        row_counts, child_votes, _ = self._measure(
            np.hstack([left_stats[:, best], right_stats[:, best]])
        )
        is_leaf = (row_counts < 2 * self.min_leaf_rows) | (
            children & NODE_POSITION_MASK >= 2**self.max_depth
        )
        leaves = (
            children[is_leaf],
            np.full(is_leaf.sum(), -1),
            np.zeros(is_leaf.sum()),
            child_votes[:, is_leaf],
        )
        splittable_counts = np.zeros((2, len(keys)))
        splittable_counts[:, parents] = (row_counts * ~is_leaf).reshape(2, -1)
        return (
            FittedNodes(*map(np.hstack, zip((keys, splits, gains, votes), leaves))),
            splittable_counts,
        )

    def finish(
        self, sample: BootstrapSample, keys: np.ndarray, row_counts: np.ndarray
    ) -> Iterator[FittedNodes]:
        """Grow subtrees to completion, level by level, from a sample containing all their rows grouped by node."""
        rows = np.arange(len(sample.draws))
        while len(keys):
            feature_subsets, column_mask = self.draw_features(keys)
            fitted, splittable_counts = self.split(
                keys,
                self.histograms(sample, rows, row_counts, column_mask),
                feature_subsets,
                column_mask,
            )
            yield fitted
            splits = fitted.splits[: len(keys)]
            is_splittable = splittable_counts > 0
            codes = sample.codes.take(
                np.repeat(self.column[splits] * len(sample.draws), row_counts) + rows
            )
            goes_right = (codes > np.repeat(self.low[splits], row_counts)) & (
                codes <= np.repeat(self.high[splits], row_counts)
            )
            right_counts = np.add.reduceat(
                goes_right, row_counts.cumsum() - row_counts, dtype=np.intp
            )
            child_masks = zip((~goes_right, goes_right), is_splittable)
            rows = np.concatenate(
                [
                    rows.compress(row_mask & np.repeat(node_mask, row_counts))
                    for row_mask, node_mask in child_masks
                ]
            )
            keys, row_counts = (
                child_keys(keys)[is_splittable],
                np.array([row_counts - right_counts, right_counts])[is_splittable],
            )
