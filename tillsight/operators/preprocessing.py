"""ML preprocessing: imputation, scaling, time-based splitting and categorical encoding.

These operators collect summary statistics from their input and then apply them as literals, so the input
is scanned more than once and should be materialized.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    unix_micros,
    when,
)

from tillsight.functions.categories import one_hot
from tillsight.functions.numbers import (
    TOLERANCE,
    finite_or_zero,
    snap_to_zero,
    has_multiple_values,
)
from tillsight.operators.numbering import with_rank

TRAIN_FRACTION = Fraction(4, 5)
ONE_HOT_SUFFIX = "_onehot"


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast the given columns to double and fill nulls with a per-column value, such as the median."""
    return df.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(fill_values[name]))
            for name in fill_values
        }
    )


def with_standard_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_scaled`` with mean 0 and population variance 1; a constant column scales to 0."""
    values = {name: finite_or_zero(name) for name in columns}
    moment_exprs = (
        array(avg(value), when(has_multiple_values(value), stddev_pop(value)))
        for value in values.values()
    )
    moments = df.agg(*moment_exprs).first()
    return df.withColumns(
        {
            f"{name}_scaled": (
                snap_to_zero((values[name] - mean) / stddev) if stddev else lit(0.0)
            )
            for name, (mean, stddev) in zip(columns, moments)
        }
    )


def robust_scores(stats_df: DataFrame) -> dict[str, Column]:
    """Build a robust scaling expression, ``(value - median) / IQR``, for each column summarized by ``describe``.

    An IQR of 0 is treated as 1, which preserves outliers in a nearly constant column.
    """
    scores = {}
    for row in stats_df.fillna(0).collect():
        iqr = row.q3 - row.q1
        scores[row.measure] = snap_to_zero(
            (col(row.measure) - row.median) / (iqr if iqr >= TOLERANCE else 1)
        )
    return scores


def build_time_split_conditions(
    orders: DataFrame, fraction: Fraction = TRAIN_FRACTION, nested: int = 1
) -> list[Column]:
    """Build ``nested`` filter conditions: the earliest fraction of orders, the earliest fraction of those, etc.

    Orders are ranked by ``purchase_timestamp``, then ``order_id``. Only these two columns are sorted;
    each condition compares a row with the last order in its split.
    """
    purchase_micros = unix_micros("purchase_timestamp")
    ranked = with_rank(
        orders.select(purchase_micros.alias("moment"), "order_id"),
        "rank",
        "moment",
        "order_id",
    )
    sizes = [ranked.count()]
    for _ in range(nested):
        sizes.append(math.floor(fraction * sizes[-1]))
    cutoff_rows = {
        row.rank: row for row in ranked.filter(col("rank").isin(sizes[1:])).collect()
    }

    def build_condition(size: int) -> Column:
        if size == 0:
            return lit(False)
        cutoff = cutoff_rows[size]
        return (purchase_micros < cutoff.moment) | (
            (purchase_micros == cutoff.moment) & (col("order_id") <= cutoff.order_id)
        )

    return [build_condition(size) for size in sizes[1:]]


def split_by_time(
    orders: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` (train, test) and ``stage``, which subdivides the training rows (core, validation)."""
    in_training, in_core = build_time_split_conditions(orders, train_fraction, nested=2)
    return orders.withColumns(
        {
            "split": when(in_training, "train").otherwise("test"),
            "stage": when(in_core, "core")
            .when(in_training, "validation")
            .otherwise("test"),
        }
    )


def collect_category_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each string column's distinct values in code point order. These levels are part of every model."""
    level_rows = (
        df.select(*columns)
        .unpivot([], None, "column", "level")
        .dropna()
        .distinct()
        .collect()
    )
    return {
        column: sorted(row.level for row in level_rows if row.column == column)
        for column in columns
    }


def with_one_hot(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``<column>_onehot`` arrays. The levels are stored in column metadata, which Parquet preserves."""
    encoded_columns = (
        one_hot(column, values).alias(
            column + ONE_HOT_SUFFIX, metadata={"levels": list(values)}
        )
        for column, values in levels.items()
    )
    return df.select("*", *encoded_columns)


def get_one_hot_levels(df: DataFrame) -> dict[str, list[str]]:
    """Read the category levels from the metadata of the one-hot encoded columns."""
    encoded_fields = (
        field for field in df.schema if field.name.endswith(ONE_HOT_SUFFIX)
    )
    return {
        field.name.removesuffix(ONE_HOT_SUFFIX): field.metadata["levels"]
        for field in encoded_fields
    }


def split_and_encode(
    orders: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Split by time and one-hot encode using only training set levels, to avoid data leakage."""
    split_df = split_by_time(orders)
    return with_one_hot(
        split_df,
        collect_category_levels(
            split_df.filter(col("split") == "train"), categorical_columns
        ),
    )


def label_summary(split_df: DataFrame, label_column: str) -> DataFrame:
    """Return order count, percentage and date range per split and label, with balanced training class weights."""
    label_stats = split_df.groupBy("split", col(label_column).alias("label")).agg(
        count("*").alias("order_count"),
        F.min("purchase_timestamp").alias("first_purchase"),
        F.max("purchase_timestamp").alias("last_purchase"),
    )
    split_window = Window.partitionBy("split")
    order_count = col("order_count")
    return label_stats.select(
        "split",
        "label",
        order_count,
        (100 * order_count / F.sum(order_count).over(split_window)).alias("share_pct"),
        "first_purchase",
        "last_purchase",
        when(
            col("split") == "train", avg(order_count).over(split_window) / order_count
        ).alias("class_weight"),
    )
