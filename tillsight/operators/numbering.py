"""Compute global row numbers and running totals without moving the table into a single partition.

Each operator splits the rows into ordered slices, processes the slices in parallel, and offsets each one by
the total of the preceding slices. Only those totals, one row per slice, are moved to a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillsight.session import shuffle_partitions
from tillsight.sources.scratch import materialize

# monotonically_increasing_id() stores the row position in the lower bits and the partition ID in the upper bits.
POSITION_BITS = 33
SLICES_PER_PARTITION = 16
MAX_SLICE_BITS = 18


def _with_offsets(
    df: DataFrame,
    measures: dict[str, Column],
    by: Sequence[str] = (),
    summed: DataFrame | None = None,
) -> DataFrame:
    """Add each measure's total over the group's preceding slices, computed from ``summed`` (default: ``df``)."""
    summed = df if summed is None else summed
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = summed.groupBy(*by, "_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    join_key = struct(*by, "_slice") if by else col("_slice")
    # Only a group that continues from the previous slice has an offset, so there is at most one row per slice.
    offsets_df = totals_df.select(
        join_key.alias("_place"),
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
    )
    offsets_df = offsets_df.dropna(how="all", subset=list(measures))
    joined_df = df.withColumn("_place", join_key).join(
        broadcast(offsets_df), "_place", "left"
    )
    return joined_df.fillna(0, list(measures))


def with_surrogate_key(
    df: DataFrame,
    output_col: str,
    natural_key: Sequence[str],
    after: int = 0,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys starting at ``after + 1``. ``natural_key`` must be unique.

    Rows are numbered in order of their natural key's hash. The result depends only on the set of natural
    keys, so it is deterministic across task retries and re-evaluation. ``df`` is evaluated twice,
    unless ``keys`` supplies the natural key of every row and can be counted instead.
    """
    slice_bits = min(
        (shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION).bit_length(),
        MAX_SLICE_BITS,
    )
    key_hash = xxhash64(*natural_key)
    slice_id = shiftright(key_hash, 64 - slice_bits)
    sliced_df, sliced_keys_df = (
        frame.withColumn("_slice", slice_id)
        for frame in (df, df if keys is None else keys)
    )
    position = F.row_number().over(
        Window.partitionBy("_slice").orderBy(key_hash, *natural_key)
    )
    surrogate_key = col("_offset") + position + after
    return _with_offsets(sliced_df, {"_offset": lit(1)}, summed=sliced_keys_df).select(
        surrogate_key.alias(output_col), *df.columns
    )


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a 1-based row number that follows the current row order, without shuffling the rows.

    Positions are materialized before use because a recomputed partition may order its rows differently.
    """
    indexed_df = materialize(df.withColumn("_id", monotonically_increasing_id()))
    sliced_df = indexed_df.withColumn("_slice", shiftright("_id", POSITION_BITS))
    row_number = col("_offset") + col("_id") % (1 << POSITION_BITS) + 1
    return _with_offsets(sliced_df, {"_offset": lit(1)}).select(
        row_number.alias(output_col), *df.columns
    )


def with_rank(df: DataFrame, output_col: str, *order_by: Column | str) -> DataFrame:
    """Prepend a 1-based rank ordered by ``order_by``, which must end in a unique column to break ties."""
    return with_row_number(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), output_col
    )


def with_running_totals(
    df: DataFrame, order_by: Column, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<measure>`` columns: the cumulative sum within each group, including the current row.

    ``order_by`` must be unique within a group, so aggregate ties first. A large group spans many slices.
    """
    sliced_df = materialize(
        df.repartitionByRange(*by, order_by).withColumn("_slice", spark_partition_id())
    )
    window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (col(f"_{name}_offset") + F.sum(name).over(window)).alias(f"running_{name}")
        for name in measures
    ]
    offsets = {f"_{name}_offset": col(name) for name in measures}
    return _with_offsets(sliced_df, offsets, by).select(*df.columns, *running_totals)


def top_rows(
    df: DataFrame, n: int, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows in the given sort order, with a 1-based rank as the first column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias(output_col), "*")
