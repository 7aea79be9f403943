"""Upsert source rows into an existing star schema table while preserving its keys.

Each merge returns the target's columns plus a ``change_type``: inserted, updated or unchanged. Target rows
missing from the source are retained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from tillsight.operators.joins import union_with_source_name
from tillsight.operators.numbering import with_row_number, with_surrogate_key
from tillsight.sources.scratch import materialize
from tillsight.sources.store import COMPRESSION

CHANGE_TYPE_COLUMN = "change_type"


def merge_by_natural_key(
    target_df: DataFrame, source_df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Upsert source rows into the target on a unique natural key, preserving target-only columns."""
    value_cols = source_df.drop(*natural_key).columns
    preserved_cols = target_df.drop(*value_cols).columns
    old, new = col("_old"), col("_new")
    joined_df = target_df.select(
        *preserved_cols, struct(*value_cols).alias("_old")
    ).join(
        source_df.select(*natural_key, struct(*value_cols).alias("_new")),
        list(natural_key),
        "full",
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged_df = joined_df.withColumns(
        {"_latest": coalesce(new, old), CHANGE_TYPE_COLUMN: change_type}
    )
    return merged_df.select(*preserved_cols, "_latest.*", CHANGE_TYPE_COLUMN).select(
        *target_df.columns, CHANGE_TYPE_COLUMN
    )


def merge_with_surrogate_keys(
    target_df: DataFrame, source_df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Upsert by natural key into a table whose first column is a surrogate key. New rows get the next key values."""
    key_col = target_df.columns[0]
    merged_df = materialize(
        merge_by_natural_key(
            target_df, source_df.select(*target_df.columns[1:]), natural_key
        ),
        COMPRESSION,
    )
    is_new = col(key_col).isNull()
    inserted_df = with_surrogate_key(
        merged_df.filter(is_new).drop(key_col),
        key_col,
        natural_key,
        after=_max_surrogate_key(target_df),
    )
    return merged_df.filter(~is_new).unionByName(inserted_df)


def merge_keyless_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Like ``merge_with_surrogate_keys`` without a natural key: match on all values, pairing duplicates one-to-one."""
    key_col, *value_cols = target_df.columns
    new_df = with_row_number(
        source_df.select(*value_cols).exceptAll(target_df.select(*value_cols)), key_col
    )
    dfs = {
        "unchanged": target_df,
        "inserted": new_df.withColumn(
            key_col, col(key_col) + _max_surrogate_key(target_df)
        ),
    }
    return union_with_source_name(dfs, CHANGE_TYPE_COLUMN).select(
        *target_df.columns, CHANGE_TYPE_COLUMN
    )


def count_changes(merged_df: DataFrame) -> DataFrame:
    """Return one row with a merge's row counts and the range of inserted keys."""
    is_new = col(CHANGE_TYPE_COLUMN) == "inserted"
    new_key = when(is_new, col(merged_df.columns[0]).cast("bigint"))
    return merged_df.agg(
        count_if(~is_new).alias("rows_before"),
        count_if(is_new).alias("rows_inserted"),
        count_if(col(CHANGE_TYPE_COLUMN) == "updated").alias("rows_updated"),
        count("*").alias("row_count"),
        F.min(new_key).alias("min_inserted_key"),
        F.max(new_key).alias("max_inserted_key"),
    )


def _max_surrogate_key(target_df: DataFrame) -> int:
    return target_df.agg(F.max(target_df.columns[0])).first()[0] or 0
