"""Compute quantile bins from all training rows, and build blocks of binned rows on the executors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tillsight.ml.arrays import to_matrix
from tillsight.ml.base import Features
from tillsight.ml.histograms import Bins

BLOCK_ROWS = 60_000
# Number of bits resolved by each pass of the radix search for a quantile.
DIGIT_BITS = 6
# Approximate maximum fan-in when merging task results.
MERGE_WIDTH = 24
SIGN_BIT = np.uint64(1 << 63)

Result = TypeVar("Result")
# For each column of a block, the sort keys of its distinct values and the number of rows below each.
CumulativeCounts = list[tuple[np.ndarray, np.ndarray]]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``BLOCK_ROWS`` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= BLOCK_ROWS:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _map_blocks(rows: DataFrame, build_block: Callable[..., object]) -> RDD:
    """Apply ``build_block`` to the columns of about ``BLOCK_ROWS`` rows at a time and return an RDD of the results."""

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            yield pa.record_batch(
                {"block": [pickle.dumps(build_block(*batch.columns))]}
            )

    return rows.mapInArrow(serialise_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def build_binned_blocks(examples: DataFrame, bins: Bins, *constants: float) -> RDD:
    """Build blocks of ``(binned features, *other columns, *constants)``. The first column holds compact features."""

    def encode_block(values: pa.Array, *other_cols: pa.Array) -> tuple:
        return (
            bins.encode(to_matrix(values, bins.width)),
            *(column.to_numpy() for column in other_cols),
            *constants,
        )

    return _map_blocks(examples, encode_block)


def tree_reduce(results: RDD, merge: Callable[[Result, Result], Result]) -> Result:
    """Merge the results of all blocks, using a multi-level tree reduction if there are many partitions."""
    depth = math.ceil(math.log(results.getNumPartitions(), MERGE_WIDTH))
    return results.treeReduce(merge, depth) if depth > 1 else results.reduce(merge)


def _compute_cumulative_counts(values: pa.Array, width: int) -> CumulativeCounts:
    bits = (to_matrix(values, width) + 0.0).view(np.uint64)
    key_counts = (
        np.unique(
            np.where(column >= SIGN_BIT, ~column, column | SIGN_BIT), return_counts=True
        )
        for column in bits.T
    )
    return [
        (keys, np.append(0, counts.cumsum()).astype(np.int32))
        for keys, counts in key_counts
    ]


def _count_rows_below(
    tallies: CumulativeCounts, known: np.ndarray, digits: np.ndarray
) -> np.ndarray:
    probes = known[..., None] + digits
    return np.array(
        [
            counts[keys.searchsorted(probe_keys)]
            for (keys, counts), probe_keys in zip(tallies, probes)
        ],
        np.int64,
    )


def _find_keys_at_ranks(tallies: RDD, width: int, ranks: np.ndarray) -> np.ndarray:
    """Find each column's sort key at each zero-based rank: the largest key with at most that many rows below it."""
    prefixes = np.zeros((width, len(ranks)), np.uint64)
    for shift in (*range(64 - DIGIT_BITS, 0, -DIGIT_BITS), 0):
        digits = np.arange(2**DIGIT_BITS, dtype=np.uint64) << shift
        counts_below = tree_reduce(
            tallies.map(partial(_count_rows_below, known=prefixes, digits=digits)),
            np.add,
        )
        prefixes = prefixes + digits[(counts_below <= ranks[:, None]).sum(axis=2) - 1]
    return prefixes


def _find_smallest_keys(tallies: RDD, count: int) -> list[np.ndarray]:
    smallest_keys = tallies.map(lambda block: [keys[:count] for keys, _ in block])
    return tree_reduce(
        smallest_keys,
        lambda left, right: [np.union1d(*pair)[:count] for pair in zip(left, right)],
    )


def compute_quantile_bins(
    rows: DataFrame,
    features: Features,
    row_count: int,
    max_bins: int,
    keep_rare: bool = False,
) -> Bins:
    """Compute upper bin edges at the exact quantiles of all rows, in steps of ``1 / max_bins``.

    With ``keep_rare``, a column with at most ``max_bins`` distinct values gets one bin per value. No values are
    shuffled: each block is sorted locally and only reports how many of its rows are below each probe key.
    """
    if not (width := len(features.numeric)):
        return Bins([], features.level_counts)
    values = rows.select(Features(features.numeric).compact().alias("values"))
    tallies = _map_blocks(
        values, partial(_compute_cumulative_counts, width=width)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        edges = list(
            map(
                np.unique,
                _find_keys_at_ranks(
                    tallies, width, np.arange(max_bins) * row_count // max_bins
                ),
            )
        )
        if keep_rare:
            smallest_keys = _find_smallest_keys(tallies, max_bins + 1)
            edges = [
                distinct if len(distinct) <= max_bins else keys
                for keys, distinct in zip(edges, smallest_keys)
            ]
    finally:
        tallies.unpersist()
    return Bins(
        [
            np.where(keys >= SIGN_BIT, keys ^ SIGN_BIT, ~keys).view(np.float64)
            for keys in edges
        ],
        features.level_counts,
    )
