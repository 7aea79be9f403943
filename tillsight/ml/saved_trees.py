"""Tree persistence: write deep trees, and score or copy deep and Spark ML trees without loading a model.

A loaded model has several JVM objects per node, which take minutes to send to executors for millions of nodes.
The same nodes in columnar form take a second.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get

from tillsight.ml.arrays import to_matrix
from tillsight.ml.base import Features
from tillsight.ml.splitting import (
    NODE_POSITION_BITS,
    NODE_POSITION_MASK,
    FittedNodes,
    Splitter,
    child_keys,
)
from tillsight.sources import files
from tillsight.sources.store import COMPRESSION

# Subfolders of a saved Spark ML forest and their file formats.
MODEL_PART_FORMATS = {"data": "parquet", "treesMetadata": "parquet", "metadata": "text"}
# Deep trees are stored in one table. Each binary value packs an array of the given dtype, covering many nodes.
DEEP_COLUMNS = {
    "key": "<i8",
    "feature": "<i4",
    "threshold": "<f8",
    "gain": "<f8",
    "votes": "<f8",
}
DEEP_SCHEMA = ", ".join(f"{name} binary" for name in DEEP_COLUMNS)


class Nodes(NamedTuple):
    """Tree nodes in columnar form. A row goes right if its ``column`` value is in ``(low, high]``.

    The ``children`` of node n are at indices 2n and 2n + 1. A leaf points to itself.
    """

    roots: np.ndarray
    children: np.ndarray
    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    votes: np.ndarray
    are_chances: bool

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return the trees' mean vote for a compact feature matrix, indexed by row and output."""
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        total = np.zeros((len(values), self.votes.shape[1]))
        for root in self.roots:
            prev_nodes = None
            nodes = np.full(len(values), root)
            while not np.array_equal(prev_nodes, nodes):
                value = flat_values[row_offsets + self.column[nodes]]
                goes_right = (value > self.low[nodes]) & (value <= self.high[nodes])
                prev_nodes = nodes
                nodes = self.children[2 * nodes + goes_right].astype(np.intp)
            total += self.votes[nodes]
        return total / (
            total.sum(axis=1, keepdims=True) if self.are_chances else len(self.roots)
        )


def read_nodes(
    spark: SparkSession, folder: str, features: Features, class_count: int
) -> Nodes:
    """Read the nodes of a saved Spark ML forest. ``class_count`` is 0 for regression."""
    nodes_df = spark.read.parquet(files.join(folder, "data")).select(
        "treeID", "nodeData.*"
    )
    threshold = get("split.leftCategoriesOrThreshold", 0).alias("threshold")
    vote = (
        F.slice("impurityStats", 1, class_count) if class_count else array("prediction")
    ).alias("vote")
    table = nodes_df.select(
        "treeID", "id", "leftChild", "rightChild", "split.featureIndex", threshold, vote
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    ids, left, right, feature_indices, thresholds = (
        column.to_numpy() for column in table.columns[1:-1]
    )

    positions = np.arange(len(ids))
    children = (
        np.where(left < 0, positions, positions - ids + np.array([left, right]))
        .T.astype(np.int32)
        .ravel()
    )
    votes = to_matrix(table["vote"].combine_chunks(), class_count or 1)
    if class_count:
        weight = votes.sum(axis=1, keepdims=True)
        votes = np.divide(votes, weight, out=np.zeros_like(votes), where=weight != 0)
    return Nodes(
        np.flatnonzero(ids == 0),
        children,
        *_build_split_conditions(features, feature_indices, thresholds),
        votes,
        bool(class_count),
    )


def _build_split_conditions(
    features: Features, feature_indices: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ``column``, ``low`` and ``high`` arrays for splits on the given feature indices."""
    # Trees are trained on one-hot features. In compact form, each maps to a level index in its categorical column.
    levels = [
        *([0] for _ in features.numeric),
        *(np.arange(count) + 1 for count in features.level_counts),
    ]
    column = np.repeat(np.arange(len(levels), dtype=np.int32), list(map(len, levels)))[
        feature_indices
    ]
    level = np.concatenate(levels)[feature_indices]
    return (
        column,
        np.where(level > 0, level - 1, thresholds),
        np.where(level > 0, level, np.inf),
    )


def write_deep_trees(
    spark: SparkSession, nodes_rdd: RDD, splitter: Splitter, folder: str
) -> None:
    """Write ``FittedNodes`` to a new folder directly from the tasks that train them."""

    def serialize_partition(batches: Iterable[FittedNodes]) -> Iterator[list[bytes]]:
        if batches := list(batches):
            keys, splits, gains, votes = map(np.hstack, zip(*batches))
            feature_indices = np.where(splits < 0, -1, splitter.feature[splits])
            columns = (
                keys,
                feature_indices,
                splitter.threshold[splits],
                gains,
                np.where(splits < 0, votes, 0).T,
            )
            yield [
                column.astype(dtype).tobytes()
                for column, dtype in zip(columns, DEEP_COLUMNS.values())
            ]

    packed_df = spark.createDataFrame(
        nodes_rdd.mapPartitions(serialize_partition), DEEP_SCHEMA
    )
    packed_df.write.parquet(files.join(folder, "data"), compression=COMPRESSION)


def _read_deep_columns(
    spark: SparkSession, folder: str, *column_names: str
) -> list[np.ndarray]:
    """Read the node keys and the requested columns of saved deep trees, sorted by key."""
    table = (
        spark.read.schema(DEEP_SCHEMA)
        .parquet(files.join(folder, "data"))
        .select("key", *column_names)
        .toArrow()
    )
    columns = {
        name: np.frombuffer(b"".join(chunks), DEEP_COLUMNS[name])
        for name, chunks in table.to_pydict().items()
    }
    order = np.argsort(columns["key"])
    return [
        (values.reshape(len(order), -1) if name == "votes" else values)[order]
        for name, values in columns.items()
    ]


def read_deep_nodes(
    spark: SparkSession, folder: str, features: Features, class_count: int
) -> Nodes:
    """Read nodes saved by ``write_deep_trees``, in the same form as ``read_nodes``."""
    keys, feature_indices, thresholds, votes = _read_deep_columns(
        spark, folder, "feature", "threshold", "votes"
    )
    children = np.where(
        feature_indices < 0,
        np.arange(len(keys)),
        np.searchsorted(keys, child_keys(keys)),
    )
    roots = np.flatnonzero(keys & NODE_POSITION_MASK == 1)
    conditions = _build_split_conditions(features, feature_indices, thresholds)
    return Nodes(
        roots,
        children.T.astype(np.int32).ravel(),
        *conditions,
        votes,
        bool(class_count),
    )


def summarize_deep_trees(
    spark: SparkSession, folder: str, features: Features
) -> tuple[int, int, list[float]]:
    """Return the tree count, node count and feature importances (gains normalized per tree, then averaged)."""
    keys, feature_indices, gains = _read_deep_columns(spark, folder, "feature", "gain")
    tree_ids = keys >> NODE_POSITION_BITS
    is_split = feature_indices >= 0
    num_trees = int((keys & NODE_POSITION_MASK == 1).sum())
    normalized_gains = (
        gains[is_split] / np.bincount(tree_ids, gains)[tree_ids[is_split]]
    )
    return (
        num_trees,
        len(keys),
        (
            np.bincount(
                feature_indices[is_split], normalized_gains, len(features.names)
            )
            / num_trees
        ).tolist(),
    )


def copy_trees(
    spark: SparkSession, source: str, target: str, is_deep: bool = False
) -> None:
    """Copy saved trees to another folder. Copies of Spark ML forests remain loadable by Spark ML."""
    if files.qualify_path(spark, source) != files.qualify_path(spark, target):
        for part, file_format in (
            {"data": "parquet"} if is_deep else MODEL_PART_FORMATS
        ).items():
            spark.read.load(files.join(source, part), file_format).write.save(
                files.join(target, part), file_format, "overwrite"
            )
