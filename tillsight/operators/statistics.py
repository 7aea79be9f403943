"""Descriptive statistics, with one output row per input column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from tillsight.functions.numbers import clamp, has_multiple_values
from tillsight.operators.quantiles import exact_quantiles
from tillsight.sources.literals import small_table


def unpivot_measures(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the columns into ``measure`` and ``value`` rows, retaining ``id_columns``."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in columns)
    return df.selectExpr(
        *id_columns, f"stack({len(columns)}, {stack_args}) AS (measure, value)"
    )


def quantile_table(
    df: DataFrame, columns: Sequence[str] | Mapping[str, Column], **probabilities: float
) -> DataFrame:
    """Return exact quantiles with one row per ``measure`` and one column per keyword, such as ``median=0.5``."""
    quantiles = exact_quantiles(df, columns, list(probabilities.values()))
    schema = ", ".join(
        ["measure string", *(f"{name} double" for name in probabilities)]
    )
    return small_table(
        df.sparkSession, [(name, *values) for name, values in quantiles.items()], schema
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, null count, mean, sample stddev, min, max and exact quartiles. Materialize ``df`` first."""
    stats_df = (
        unpivot_measures(df, columns)
        .groupBy("measure")
        .agg(
            count("value").alias("value_count"),
            count_if(isnull("value")).alias("missing_count"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    count_columns = ["value_count", "missing_count"]
    return (
        quantile_table(df, columns, q1=0.25, median=0.5, q3=0.75)
        .join(stats_df, "measure", "left")
        .fillna(0, count_columns)
        .select(
            "measure",
            *count_columns,
            "mean",
            "std",
            "minimum",
            "q1",
            "median",
            "q3",
            "maximum",
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations over rows where both values are non-null; null if either column is constant."""

    def correlate_with(other: str) -> Column:
        denominator = sqrt(regr_sxx("value", other) * regr_syy("value", other))
        both_non_null = isnotnull("value") & isnotnull(other)
        is_defined = has_multiple_values(
            when(both_non_null, col("value"))
        ) & has_multiple_values(when(both_non_null, col(other)))
        return when(
            is_defined, clamp(try_divide(regr_sxy("value", other), denominator), -1, 1)
        ).alias(f"corr_{other}")

    return (
        unpivot_measures(df, columns, *columns)
        .groupBy("measure")
        .agg(*map(correlate_with, columns))
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    counts = df.selectExpr(
        *(f"count_if({column} IS NULL) AS {column}" for column in df.columns)
    )
    return counts.unpivot([], None, "column_name", "missing_count")


def value_counts(orders: DataFrame, label_column: str) -> DataFrame:
    """Return the count and percentage of orders for each value of a low-cardinality label column."""
    counts = orders.groupBy(label_column).agg(count("*").alias("order_count"))
    return counts.withColumn(
        "share_pct",
        100 * col("order_count") / F.sum("order_count").over(Window.partitionBy()),
    )


def dataset_summary(
    orders: DataFrame, *measures: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize an order-level table: row count, purchase date range, nulls, duplicate orders and extra measures."""
    nulls_per_row = expr(
        " + ".join(f"int({column} IS NULL)" for column in orders.columns)
    )
    return orders.groupBy(*by).agg(
        count("*").alias("order_count"),
        F.min("purchase_timestamp").alias("first_purchase"),
        F.max("purchase_timestamp").alias("last_purchase"),
        zeroifnull(F.sum(nulls_per_row)).alias("missing_cells"),
        (count("*") - count_distinct("order_id")).alias("repeated_orders"),
        *measures,
    )
