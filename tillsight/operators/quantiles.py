"""Exact quantiles for datasets of any size.

Spark's ``percentile`` and ``median`` collect every distinct value of a group in one task. These operators
return the same linearly interpolated results with bounded memory per task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillsight.operators.joins import skew_aware_join
from tillsight.operators.numbering import with_running_totals
from tillsight.sources.literals import small_table

# A quantile sketch splits a bracket into this many buckets, with each boundary accurate to half a bucket.
STEPS = 500
SKETCH_ACCURACY = 2 * STEPS
# Maximum bracket size at which values are collected instead of sketched.
LISTING_LIMIT = 20_000


class _Bracket(NamedTuple):
    """A search interval for one column, with approximately ``size`` values strictly inside it.

    ``low`` and ``high`` are bounds on the target value estimated by a sketch. ``floor`` and ``ceiling``
    are bounds guaranteed by exact counts.
    """

    column: int
    low: float = -math.inf
    high: float = math.inf
    size: float = math.inf
    floor: float = -math.inf
    ceiling: float = math.inf


def _measure(values_df: DataFrame, brackets: Sequence[_Bracket]) -> dict[_Bracket, Row]:
    """Count values relative to each bracket's bounds and collect those inside, or sketch them if too many.

    ``collect_list`` and sketches disable code generation for an aggregation. Once the brackets are narrow, the
    counts therefore run separately, and only the few values inside a bracket go through the slower aggregation.
    """
    bounds = [
        (index, bracket.column, bracket.low, bracket.high)
        for index, bracket in enumerate(brackets)
    ]
    bounds_df = small_table(
        values_df.sparkSession,
        bounds,
        "bracket int, column int, low double, high double",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    value_in_range = when((value > low) & (value < high), value)
    if can_collect := all(bracket.size <= LISTING_LIMIT for bracket in brackets):
        split_points = sort_array(collect_list(value_in_range))
    else:
        probabilities = expr(
            f"array({', '.join(f'{step / STEPS}D' for step in range(STEPS + 1))})"
        )
        split_points = percentile_approx(value_in_range, probabilities, SKETCH_ACCURACY)
    counts = [
        count_if(value < low).alias("below"),
        count_if(value <= low).alias("up_to_low"),
        count(value_in_range).alias("inside"),
        count_if(value <= high).alias("up_to_high"),
        lit(can_collect).alias("listed"),
    ]
    joined_df = values_df.join(broadcast(bounds_df), "column")
    split_points = split_points.alias("marks")
    if all(bracket.size == math.inf for bracket in brackets):
        stats_df = joined_df.groupBy("bracket").agg(*counts, split_points)
    else:
        split_points_df = (
            joined_df.filter((value > low) & (value < high))
            .groupBy("bracket")
            .agg(split_points)
        )
        stats_df = (
            joined_df.groupBy("bracket")
            .agg(*counts)
            .join(split_points_df.hint("shuffle_hash"), "bracket", "left")
        )
    return {brackets[row.bracket]: row for row in stats_df.collect()}


def _narrow_bracket(bracket: _Bracket, rank: int, stats: Row) -> float | _Bracket:
    """Return the value at the zero-based rank if ``stats`` determines it, otherwise the next bracket to search."""
    column, low, high, _, floor, ceiling = bracket
    if rank < stats.below:
        return _Bracket(column, floor, low)
    if rank >= stats.up_to_high:
        return _Bracket(column, high, ceiling)
    position = rank - stats.up_to_low
    if position < 0:
        return low
    if position >= stats.inside:
        return high
    if stats.listed:
        return stats.marks[position]
    split_points = [low, *stats.marks, high, high]
    step = (position + 1) * STEPS // stats.inside
    return _Bracket(
        column,
        split_points[step],
        split_points[step + 3],
        4 * stats.inside / STEPS + 1,
        low,
        high,
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, Column],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute exact quantiles of columns or named expressions, ignoring null and NaN; ``None`` if no values remain.

    Each pass sketches the values in a bracket around every target rank, narrowing the bracket by over
    100x, until it is small enough to collect. Two passes handle two million rows and five handle a
    trillion. Input rows are not shuffled, but ``df`` is scanned up to twice per pass, so it should be materialized.
    """
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {name: col(name) for name in columns}
    )
    row_values = array(*(column.cast("double") for column in expressions.values()))
    values_df = df.select(posexplode(row_values).alias("column", "value")).dropna()

    bracket_stats = _measure(
        values_df, [_Bracket(column) for column in range(len(expressions))]
    )
    positions = {
        bracket.column: [
            Fraction(probability).limit_denominator() * (stats.up_to_high - 1)
            for probability in probabilities
        ]
        for bracket, stats in bracket_stats.items()
    }
    pending = {
        (column, rank): _Bracket(column)
        for column, target_positions in positions.items()
        for position in target_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    results = {}
    while pending:
        for (column, rank), bracket in pending.items():
            results[column, rank] = _narrow_bracket(
                bracket, rank, bracket_stats[bracket]
            )
        pending = {
            target: result
            for target, result in results.items()
            if isinstance(result, _Bracket)
        }
        if pending:
            bracket_stats = _measure(values_df, sorted(set(pending.values())))

    def interpolate(column: int, position: Fraction) -> float:
        lower = results[column, math.floor(position)]
        upper = results[column, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return {
        name: (
            [interpolate(column, position) for position in positions[column]]
            if column in positions
            else [None] * len(probabilities)
        )
        for column, name in enumerate(expressions)
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str] | Mapping[str, Column]
) -> dict[str, float | None]:
    """Return the exact median of each column or named expression, or ``None`` if it has no values."""
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column, or ``None`` if it has no values."""
    return exact_medians(df, [column])[column]


def with_group_median(
    df: DataFrame, column: str, by: Sequence[str], output_column: str
) -> DataFrame:
    """Add the median of a column within each group. Supports high-cardinality, skewed and null grouping keys."""
    keyed_df = df.withColumn("_group", struct(*by))
    non_null_df = keyed_df.filter(col(column).isNotNull())
    counts = non_null_df.groupBy("_group", column).agg(count("*").alias("rows"))
    running_counts = with_running_totals(counts, col(column), ["rows"], by=["_group"])
    counts_with_size = skew_aware_join(
        running_counts,
        non_null_df.groupBy("_group").agg(count("*").alias("size")),
        "_group",
    )
    # The group's midpoint falls within one value's rank range, or exactly on the boundary between two.
    median_rows = counts_with_size.filter(
        (col("size") / 2).between(
            col("running_rows") - col("rows"), col("running_rows")
        )
    )
    medians = median_rows.groupBy("_group").agg(avg(column).alias(output_column))
    return skew_aware_join(keyed_df, medians, "_group", how="left").drop("_group")


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles in a single pass, one row per column and percentile. Relative rank error is at most 0.05%."""
    sketches = (
        df.select(*(col(name).cast("double") for name in columns))
        .unpivot([], None, "feature", "value")
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], 2_000
            ).alias("values"),
        )
    )
    requested_quantiles = [
        (name, index, percentile)
        for name in columns
        for index, percentile in enumerate(percentiles)
    ]
    return (
        small_table(
            df.sparkSession,
            requested_quantiles,
            "feature string, index int, quantile_pct int",
        )
        .join(sketches, "feature", "left")
        .select(
            "feature",
            "quantile_pct",
            zeroifnull("value_count").alias("value_count"),
            get("values", "index").alias("approx_value"),
        )
    )
