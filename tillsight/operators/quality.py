"""Data quality: profiling and key checks that return reports, and validations that fail the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    exists,
    inline,
    isnan,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tillsight.errors import DataQualityError
from tillsight.functions.money import rounded_percentage
from tillsight.functions.numbers import is_finite
from tillsight.operators.cleaning import deduplicate_wide_rows
from tillsight.operators.joins import union_all
from tillsight.sources.literals import small_table

SAMPLE_SIZE = 10


class Relationship(NamedTuple):
    """A foreign key relationship: every non-null child key must exist in the parent column."""

    child_table: str
    key_column: str
    parent_table: str
    parent_column: str


def status_column(failed: Column) -> Column:
    """Build the ``status`` column of a check: FAILED if the condition is true, otherwise PASSED."""
    return when(failed, "FAILED").otherwise("PASSED").alias("status")


def is_missing(column: str, data_type: str) -> Column:
    """Check whether a value is null, an empty string or NaN."""
    value = col(column)
    if data_type == "string":
        return value.isNull() | (value == "")
    if data_type in ("float", "double"):
        return value.isNull() | isnan(value)
    return value.isNull()


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Return missing value counts per column, along with the table's row, column and duplicate row counts."""
    # Rename columns by position, because raw column names may contain dots or backticks.
    positional_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    column_stats = [
        struct(
            lit(original_name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(is_missing(column, data_type)).alias("missing_count"),
        )
        for original_name, (column, data_type) in zip(df.columns, positional_df.dtypes)
    ]
    distinct_count = deduplicate_wide_rows(positional_df, positional_df.columns).count()
    totals = positional_df.agg(
        F.count("*").alias("row_count"),
        (F.count("*") - distinct_count).alias("duplicate_rows"),
        array(*column_stats).alias("columns"),
    )
    return totals.select("row_count", "duplicate_rows", inline("columns")).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "data_type",
        "row_count",
        lit(len(column_stats)).alias("column_count"),
        "duplicate_rows",
        "missing_count",
        rounded_percentage(col("missing_count"), col("row_count")).alias("missing_pct"),
    )


def check_relationships(
    tables: Mapping[str, DataFrame], relationships: Sequence[Relationship]
) -> DataFrame:
    """Check referential integrity, returning key and orphan counts and up to ten sample orphans per relationship.

    Child and parent keys are counted in one aggregation instead of being joined, so partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """

    def select_keys(index: int, table: str, column: str, is_child: bool) -> DataFrame:
        key = col(column).cast("string").alias("key")
        return tables[table].select(
            lit(index).alias("check"), key, lit(is_child).alias("is_child")
        )

    all_keys = union_all(
        select_keys(index, table, column, is_child)
        for index, (child, key, parent, parent_key) in enumerate(relationships)
        for table, column, is_child in ((child, key, True), (parent, parent_key, False))
    )
    key_stats = all_keys.groupBy("check", "key").agg(
        count_if("is_child").alias("child_rows"),
        bool_or(~col("is_child")).alias("in_parent"),
    )
    key = col("key")
    in_child = col("child_rows") > 0
    in_parent = col("in_parent")
    key_stats = key_stats.withColumn("orphan", when(in_child & ~in_parent, key))
    counts = key_stats.groupBy("check").agg(
        F.sum("child_rows").alias("child_rows"),
        F.count(when(in_child, key)).alias("child_keys"),
        F.count(when(in_parent, key)).alias("parent_keys"),
        F.count("orphan").alias("orphan_keys"),
    )
    orphan_samples = (
        key_stats.filter(col("orphan").isNotNull())
        .withColumn(
            "place", row_number().over(Window.partitionBy("check").orderBy("orphan"))
        )
        .filter(col("place") <= SAMPLE_SIZE)
        .groupBy("check")
        .agg(sort_array(collect_list("orphan")).alias("sample"))
    )
    checks = small_table(
        all_keys.sparkSession,
        [(index, *relationship) for index, relationship in enumerate(relationships)],
        "check int, child_table string, key_column string, parent_table string, parent_column string",
    )
    return (
        checks.join(counts, "check", "left")
        .join(orphan_samples, "check", "left")
        .fillna(0)
        .select(
            "child_table",
            "key_column",
            "parent_table",
            *counts.columns[1:],
            status_column(col("orphan_keys") > 0),
            coalesce("sample", array()).alias("sample_orphans"),
        )
    )


def check_primary_key(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return a one-row primary key report, counting duplicate and null values as bad keys."""
    counts = df.agg(
        F.count("*").alias("row_count"), count_distinct(column).alias("distinct_keys")
    )
    bad_keys = col("row_count") - col("distinct_keys")
    return counts.select(
        lit(table_name).alias("table_name"),
        lit(column).alias("column_name"),
        "*",
        bad_keys.alias("bad_keys"),
        status_column(bad_keys > 0),
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``DataQualityError`` if any required column is missing."""
    if missing := [column for column in columns if column not in df.columns]:
        raise DataQualityError(f"Required columns are missing: {missing}")


def require_unique(df: DataFrame, *key_columns: str) -> None:
    """Raise ``DataQualityError`` if a key is duplicated or any key column is null."""
    has_null = exists(
        array(*(isnull(column) for column in key_columns)), lambda is_null: is_null
    )
    violation = (
        df.groupBy(*key_columns).count().filter((col("count") > 1) | has_null).first()
    )
    if violation:
        raise DataQualityError(f"Key is repeated or null: {violation.asDict()}")


def require_finite(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``DataQualityError``, listing the affected columns, if any value is null, NaN or infinite."""
    counts = df.agg(
        *((F.count("*") - count_if(is_finite(name))).alias(name) for name in columns)
    ).first()
    if invalid_counts := {
        name: count for name, count in counts.asDict().items() if count
    }:
        raise DataQualityError(f"Missing or infinite values: {invalid_counts}")


def require_exactly_one_match(df: DataFrame, lookup_df: DataFrame, key: str) -> None:
    """Raise ``DataQualityError`` unless every key in ``df`` occurs exactly once in ``lookup_df``."""
    required_keys = df.select(key, lit(True).alias("wanted"))
    lookup_keys = lookup_df.select(key, lit(False).alias("wanted"))
    match_counts = (
        required_keys.union(lookup_keys)
        .groupBy(key)
        .agg(
            bool_or("wanted").alias("wanted"), count_if(~col("wanted")).alias("matches")
        )
    )
    violation = match_counts.filter(col("wanted") & (col("matches") != 1)).first()
    if violation:
        raise DataQualityError(
            f"{key} {violation[key]!r} has {violation.matches} matches instead of one"
        )
