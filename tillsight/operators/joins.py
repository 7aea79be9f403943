"""Join and union helpers that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

MAX_BROADCAST_KEYS = 1_000_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle. A table that was just deduplicated or aggregated by the key would reuse its partitioning,
    leaving a hot key in a single task. Adding one bit of the key's hash to the join keys forces a shuffle on
    each side; the full hash would add eight incompressible bytes to every row. Spark still broadcasts the
    lookup table if it is small enough.
    """
    key_bit = xxhash64(*join_keys) > 0
    df = df.withColumn("_key_bit", key_bit)
    lookup_df = lookup_df.withColumn("_key_bit", key_bit)
    return df.join(lookup_df, [*join_keys, "_key_bit"], how).drop("_key_bit")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small, to avoid shuffling the other side of a join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_KEYS else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Semi-join a large table to ``keys_df``, shuffling it only if ``key_count`` exceeds the broadcast limit."""
    return df.join(
        broadcast(keys_df) if key_count <= MAX_BROADCAST_KEYS else keys_df.distinct(),
        keys_df.columns,
        "semi",
    )


def nullify_orphan_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Set ``key`` to null where it has no match in ``lookup_df``, which must be unique on ``key``."""
    joined_df = skew_aware_join(
        df, lookup_df.select(key, lit(True).alias("_known")), key, how="left"
    )
    return joined_df.withColumn(key, when(col("_known"), col(key))).select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_name(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames like ``union_all``, prepending a column with each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def append_scalar_columns(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Append the columns of ``others``, which must have at most one row each, to every row of ``df``."""
    subqueries = {
        f"_row{index}": other.select(struct(*other.columns)).scalar()
        for index, other in enumerate(others)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )
