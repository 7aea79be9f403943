"""Deterministic sampling and partitioning, so that results depend only on the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tillsight.sources.scratch import checkpoint_frame

ROWS_PER_TASK = 8_000
TASK_COUNT_SOFT_LIMIT = 4_096
MAX_ROWS_PER_TASK = 500_000


def row_hash(key_cols: Sequence[str], seed: int) -> Column:
    """Return a hash that depends only on the row's key and the seed."""
    return xxhash64(*key_cols, lit(seed))


def sample_by_key(
    df: DataFrame, key_cols: Sequence[str], sample_size: int, row_count: int, seed: int
) -> DataFrame:
    """Uniformly sample about ``sample_size`` of the ``row_count`` rows by key hash, or return all if there are fewer."""
    if row_count <= sample_size:
        return df
    return df.filter(
        row_hash(key_cols, seed) < 2**64 * sample_size // row_count - 2**63
    )


def compute_task_count(row_count: int, enough: int = TASK_COUNT_SOFT_LIMIT) -> int:
    """Return the task count: one per ``ROWS_PER_TASK`` rows, up to the soft limit ``enough``.

    Each task adds a full set of statistics to every training iteration. Past the soft limit, tasks therefore
    grow to ``MAX_ROWS_PER_TASK`` rows before the count scales with the data again, in steps of ``enough``.
    """
    return max(
        1,
        min(
            math.ceil(row_count / ROWS_PER_TASK),
            enough * math.ceil(row_count / (enough * MAX_ROWS_PER_TASK)),
        ),
    )


def max_concurrent_fits(spark: SparkSession, tasks_per_fit: int) -> int:
    """Return how many concurrent fits keep all cores busy. More would only fill the cache with copies of the data."""
    return math.ceil(2 * spark.sparkContext.defaultParallelism / tasks_per_fit)


def repartition_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int,
    enough: int = TASK_COUNT_SOFT_LIMIT,
) -> DataFrame:
    """Hash-partition rows by key for work with a high per-row cost."""
    return df.repartition(compute_task_count(row_count, enough), *key_cols)


def checkpoint_deterministic_layout(
    df: DataFrame,
    key_cols: Sequence[str],
    row_count: int,
    enough: int = TASK_COUNT_SOFT_LIMIT,
) -> DataFrame:
    """Partition and sort rows deterministically by key, then drop the key columns and checkpoint.

    Spark ML seeds its sampling per partition, so this makes its models independent of input files,
    cluster size and task retries.
    """
    return checkpoint_frame(
        repartition_by_key(df, key_cols, row_count, enough)
        .sortWithinPartitions(*key_cols)
        .drop(*key_cols)
    )
