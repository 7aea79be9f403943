"""Histogram construction and split finding for gradient boosting on binned features.

Bins are indexed globally across all columns, and each bin represents one candidate split. A numeric
bin sends itself and all lower bins of its column left; a categorical bin sends only itself left,
like a split on a one-hot feature. Trees are complete and stored as heaps: node n has children 2n + 1 and
2n + 2.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Maximum size of a joint histogram over bundled columns, chosen to fit in the CPU cache.
MAX_JOINT_BINS = 4_500
# Gradients are quantized to this fraction of their range so that their sums are exact in any order.
RESOLUTION = 2.0**-24


class Bins:
    """Bin layout for numeric columns (given by upper edges) followed by categorical columns (given by level counts)."""

    def __init__(
        self, edges: Sequence[Sequence[float]], level_counts: Sequence[int]
    ) -> None:
        self.edges = [np.asarray(column) for column in edges]
        sizes = [len(column) + 1 for column in edges] + [
            count + 1 for count in level_counts
        ]
        self.sizes = sizes
        self.count = sum(sizes)
        self.width = len(sizes)
        self.starts = np.cumsum([0, *sizes])
        columns = np.repeat(np.arange(self.width), sizes)
        first_left_bin = np.where(
            columns < len(edges), self.starts[columns], np.arange(self.count)
        )
        # A sentinel split at index ``count`` sends every row left and marks unsplit nodes.
        self.column = np.append(columns, 0)
        self.lowest = np.append(first_left_bin, 0)

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode a compact feature matrix as per-column bin codes, indexed by column and row."""
        codes = np.empty((self.width, len(values)), np.min_scalar_type(max(self.sizes)))
        for column, column_values in enumerate(values.T):
            codes[column] = (
                np.searchsorted(self.edges[column], column_values)
                if column < len(self.edges)
                else column_values
            )
        return codes

    def descend(self, codes: np.ndarray, splits: np.ndarray, depth: int) -> np.ndarray:
        """Traverse one tree to the given depth and return the node that each row reaches."""
        nodes = np.zeros(codes.shape[1], np.min_scalar_type(2 ** (depth + 1)))
        for level in map(level_nodes, range(depth)):
            goes_right = np.zeros(len(nodes), bool)
            for node, split in enumerate(splits[level], level.start):
                code = codes[self.column[split]]
                start = self.starts[self.column[split]]
                goes_right |= (nodes == node) & (
                    (code < int(self.lowest[split] - start))
                    | (code > int(split - start))
                )
            nodes = 2 * nodes + 1 + goes_right
        return nodes

    def bundles(
        self, max_bins: int, columns: Sequence[int] | None = None
    ) -> list[list[int]]:
        """Group columns (default: all) into bundles of at most ``max_bins`` joint bins. An oversized column gets its own."""
        bundles = []
        remaining = sorted(
            range(self.width) if columns is None else columns,
            key=self.sizes.__getitem__,
        )
        while remaining:
            bundle = [remaining.pop()]
            while (
                remaining
                and math.prod(self.sizes[column] for column in (remaining[0], *bundle))
                <= max_bins
            ):
                bundle.insert(0, remaining.pop(0))
            bundles.append(bundle)
        return bundles

    def per_feature(self, bin_values: np.ndarray) -> list[float]:
        """Return totals per numeric column and category, skipping each categorical column's first bin (unseen values)."""
        columns = np.split(bin_values[: self.count], self.starts[1:-1])
        numeric = columns[: len(self.edges)]
        categorical = columns[len(self.edges) :]
        return np.concatenate(
            [
                [column.sum() for column in numeric],
                *(column[1:] for column in categorical),
            ]
        ).tolist()


class TreeEnsemble(NamedTuple):
    """Splits and leaf values, indexed by iteration, output and node."""

    splits: np.ndarray
    leaves: np.ndarray

    def between(self, start: int, stop: int) -> TreeEnsemble:
        """Return the trees for iterations in ``[start, stop)``."""
        return TreeEnsemble(self.splits[start:stop], self.leaves[start:stop])

    def add_to(
        self, margins: np.ndarray | float, codes: np.ndarray, bins: Bins
    ) -> np.ndarray:
        """Return the margins, indexed by output and row, after adding each tree's predictions in order."""
        num_iterations, num_outputs, num_internal_nodes = self.splits.shape
        margins = np.broadcast_to(margins, (num_outputs, codes.shape[1])).copy()
        for iteration, output in np.ndindex(num_iterations, num_outputs):
            nodes = bins.descend(
                codes, self.splits[iteration, output], num_internal_nodes.bit_length()
            )
            margins[output] += self.leaves[iteration, output].take(
                nodes - num_internal_nodes
            )
        return margins


def level_nodes(level: int) -> slice:
    """Return the slice of node indices at a tree level, where the root is level 0."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins, indexed by class and row, to class probabilities."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def build_histograms(
    codes: np.ndarray,
    bins: Bins,
    nodes: np.ndarray,
    node_count: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> np.ndarray:
    """Sum gradients, Hessians and row counts by output, node and bin. Nodes and derivatives are indexed by output and row.

    Each pass over the rows builds a joint histogram for a column bundle, which is then marginalized per column.
    Hessians must be non-negative multiples of ``RESOLUTION`` so they can be packed into integers with counts in the low bits.
    """
    count_bits = codes.shape[1].bit_length()
    scaled_hessian = hessian / RESOLUTION
    if count_bits > 1 and scaled_hessian.sum(axis=1).max() >= 2.0 ** (62 - count_bits):
        halves = zip(
            *(
                np.array_split(array, 2, axis=1)
                for array in (codes, nodes, gradient, hessian)
            )
        )
        return sum(
            build_histograms(half_codes, bins, half_nodes, node_count, *derivatives)
            for half_codes, half_nodes, *derivatives in halves
        )
    histograms = np.empty((3, len(nodes), node_count, bins.count))
    packed = scaled_hessian.astype(np.int64) << count_bits | 1
    packed_sums = np.empty(histograms.shape[1:], np.int64)
    for bundle in bins.bundles(min(MAX_JOINT_BINS, codes.shape[1] // (2 * node_count))):
        joint_codes, joint_size = np.uint32(0), 1
        for column in bundle:
            joint_codes = joint_codes * bins.sizes[column] + codes[column]
            joint_size = joint_size * bins.sizes[column]
        for output, row_nodes in enumerate(nodes):
            flat_indices = (row_nodes * np.uint32(joint_size) + joint_codes).astype(
                np.intp
            )
            for weights, totals in (gradient[output], histograms[0, output]), (
                packed[output],
                packed_sums[output],
            ):
                np.add.at(
                    joint_hist := np.zeros(node_count * joint_size, weights.dtype),
                    flat_indices,
                    weights,
                )
                for column in bundle:
                    joint_hist = joint_hist.reshape(node_count, bins.sizes[column], -1)
                    totals[:, bins.starts[column] : bins.starts[column + 1]] = (
                        np.einsum("abc->ab", joint_hist)
                    )
                    joint_hist = np.einsum("abc->ac", joint_hist)
    histograms[1], histograms[2] = (
        packed_sums >> count_bits
    ) * RESOLUTION, packed_sums % 2**count_bits
    return histograms


def find_best_splits(
    histograms: np.ndarray, bins: Bins, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split, its gain, and the Newton steps of its two children.

    ``histograms`` is indexed by statistic (gradient, Hessian, row count), output, node and bin.
    """
    cumulative = np.cumsum(np.insert(histograms, 0, 0, axis=-1), axis=-1)
    node_stats = cumulative[..., bins.starts[1], None]
    left_stats = np.concatenate(
        [cumulative[..., 1:] - cumulative[..., bins.lowest[:-1]], node_stats], axis=-1
    )
    gradient, hessian, row_counts = np.stack(
        [left_stats, node_stats - left_stats], axis=1
    )
    steps = np.divide(gradient, hessian, out=np.zeros_like(gradient), where=hessian > 0)
    split_scores = (gradient * steps).sum(axis=0)
    parent_scores = split_scores[..., -1:]
    is_valid = (row_counts.min(axis=0) >= min_leaf_rows) & (
        split_scores > parent_scores * (1 + 1e-9)
    )
    gains = np.where(is_valid, split_scores - parent_scores, 0)
    splits = np.where(is_valid.any(axis=-1), gains.argmax(axis=-1), bins.count)
    child_steps = np.take_along_axis(steps, splits[None, ..., None], axis=-1)
    return splits, gains.max(axis=-1), np.concatenate(child_steps, axis=-1)
