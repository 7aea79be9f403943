"""Two-phase training of deep trees, as in PLANET (Panda et al., 2009).

Near the root, nodes are few and large, so their histograms are aggregated over all row blocks, level by level.
Further down, each task's histograms would be larger than its data. Once a node is small, its rows are therefore shuffled
to a single task, which builds the subtree locally. Each tree samples from all rows, while data per task stays bounded.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD

from tillsight.ml.binning import tree_reduce
from tillsight.ml.splitting import (
    NODE_POSITION_BITS,
    FittedNodes,
    Histograms,
    BootstrapSample,
    Splitter,
    child_keys,
)

# Maximum number of sampled rows across all subtrees built by one task.
MAX_SUBTREE_ROWS = 750_000
# Approximate limit on the number of nodes whose histograms are aggregated in one pass.
MAX_NODES_PER_PASS = 1_000
# Evenly spaced quantiles of Poisson(1), used to look up each row's bootstrap count.
POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
POISSON_LOOKUP = np.searchsorted(
    POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# Bin codes, labels and hashes for a few thousand rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class TopTree:
    """The top levels of a tree. Its frontier consists of ``large`` nodes, and ``small`` nodes with their row counts."""

    root: int
    large: list[int]
    small: dict[int, float] = field(default_factory=dict)
    splits: dict[int, int] = field(default_factory=dict)

    def route(
        self, block: Block, splitter: Splitter, keys: Iterable[int]
    ) -> tuple[BootstrapSample, list[np.ndarray]]:
        """Return this tree's bootstrap sample of a block and the sampled row indices at each given frontier node."""
        codes, labels, hashes = block
        random_bits = (
            hashes.view(np.uint64) * (splitter.scramble(np.array([self.root - 1])) | 1)
            >> 48
        )
        sample_counts = POISSON_LOOKUP.take(random_bits.view(np.int64))
        node_masks = {self.root: sample_counts > 0}
        for key, split in self.splits.items():
            code = codes[splitter.column[split]]
            in_node = node_masks.pop(key)
            goes_right = (
                in_node & (code > splitter.low[split]) & (code <= splitter.high[split])
            )
            node_masks.update(
                zip(child_keys(key).tolist(), (in_node ^ goes_right, goes_right))
            )
        return BootstrapSample(codes, labels, sample_counts), [
            np.flatnonzero(node_masks[key]) for key in keys
        ]


def _compute_large_node_histograms(
    block: Block, splitter: Splitter, trunks: Sequence[TopTree]
) -> list[Histograms]:
    histograms = []
    for top_tree in trunks:
        sample, node_rows = top_tree.route(block, splitter, top_tree.large)
        _, column_mask = splitter.draw_features(np.array(top_tree.large))
        histograms.append(
            splitter.histograms(
                sample,
                np.concatenate(node_rows),
                np.array(list(map(len, node_rows))),
                column_mask,
            )
        )
    return histograms


def _merge_histograms(
    first: list[Histograms], second: list[Histograms]
) -> list[Histograms]:
    return [
        {column: left[column] + right[column] for column in left}
        for left, right in zip(first, second)
    ]


def grow_top_trees(
    blocks: RDD, splitter: Splitter, num_trees: int, max_small_node_rows: float
) -> list[tuple[TopTree, list[FittedNodes]]]:
    """Split roots and nodes above ``max_small_node_rows`` or the per-task limit. Return each top tree with its nodes."""
    top_trees = [
        TopTree(tree_id << NODE_POSITION_BITS | 1, [tree_id << NODE_POSITION_BITS | 1])
        for tree_id in range(num_trees)
    ]
    nodes_by_root = {top_tree.root: [] for top_tree in top_trees}
    while active_trees := [top_tree for top_tree in top_trees if top_tree.large]:
        active_trees = active_trees[
            : np.searchsorted(
                np.cumsum([len(top_tree.large) for top_tree in active_trees]),
                MAX_NODES_PER_PASS,
            )
            + 1
        ]
        tree_histograms = tree_reduce(
            blocks.map(
                partial(
                    _compute_large_node_histograms,
                    splitter=splitter,
                    trunks=active_trees,
                )
            ),
            _merge_histograms,
        )
        for top_tree, histograms in zip(active_trees, tree_histograms):
            keys = np.array(top_tree.large)
            fitted, splittable_counts = splitter.split(
                keys, histograms, *splitter.draw_features(keys)
            )
            nodes_by_root[top_tree.root].append(fitted)
            children = child_keys(keys)
            is_large = splittable_counts > min(max_small_node_rows, MAX_SUBTREE_ROWS)
            is_small = (splittable_counts > 0) & ~is_large
            top_tree.splits.update(
                (key, split)
                for key, split in zip(top_tree.large, fitted.splits.tolist())
                if split >= 0
            )
            top_tree.small.update(
                zip(children[is_small].tolist(), splittable_counts[is_small].tolist())
            )
            top_tree.large = children[is_large].tolist()
    return [(top_tree, nodes_by_root[top_tree.root]) for top_tree in top_trees]


def _assign_subtrees_to_tasks(trunks: Sequence[TopTree]) -> dict[int, int]:
    """Map each small node to a task using next-fit decreasing bin packing."""
    node_sizes = sorted(
        (
            (row_count, key)
            for top_tree in trunks
            for key, row_count in top_tree.small.items()
        ),
        reverse=True,
    )
    task_by_node, task_id, task_rows = {}, 0, 0
    for row_count, key in node_sizes:
        if task_rows + row_count > MAX_SUBTREE_ROWS:
            task_id, task_rows = task_id + 1, 0
        task_by_node[key], task_rows = task_id, task_rows + row_count
    return task_by_node


def grow_subtrees(blocks: RDD, splitter: Splitter, trunks: Sequence[TopTree]) -> RDD:
    """Return an RDD of ``FittedNodes`` for the subtrees rooted at the small nodes of the given top trees."""
    task_by_node = _assign_subtrees_to_tasks(trunks)

    def emit_shuffle_records(
        block: Block,
    ) -> Iterator[tuple[int, tuple[int, int, bytes]]]:
        for top_tree in trunks:
            sample, node_rows = top_tree.route(block, splitter, top_tree.small)
            for key, rows in zip(top_tree.small, node_rows):
                # Bin codes have low cardinality but no runs, so the shuffle codec alone would barely compress them.
                payload = pickle.dumps([array.take(rows, axis=-1) for array in sample])
                yield task_by_node[key], (
                    key,
                    len(payload),
                    pa.compress(payload, "zstd", asbytes=True),
                )

    def fit_partition(
        records: Iterable[tuple[int, int, bytes]],
    ) -> Iterator[FittedNodes]:
        if records := sorted(records):
            chunks = [
                pickle.loads(pa.decompress(payload, size, "zstd", asbytes=True))
                for _, size, payload in records
            ]
            keys, starts = np.unique([key for key, *_ in records], return_index=True)
            row_counts = np.add.reduceat(
                [len(sample_counts) for *_, sample_counts in chunks], starts
            )
            yield from splitter.finish(
                BootstrapSample(*map(np.hstack, zip(*chunks))), keys, row_counts
            )

    return (
        blocks.flatMap(emit_shuffle_records)
        .partitionBy(max(task_by_node.values(), default=0) + 1, int)
        .values()
        .mapPartitions(fit_partition)
    )
