"""Clean raw exports: remove duplicate rows and parse strings into timestamps and numbers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    month,
    quarter,
    xxhash64,
    year,
    zeroifnull,
)

from tillsight.functions.dates import days_between, utc_date
from tillsight.functions.parsing import parse_amount, parse_time, parse_whole_number
from tillsight.operators.joins import MAX_BROADCAST_KEYS
from tillsight.sources.schemas import EXPORT_KEYS
from tillsight.sources.scratch import materialize

ORDER_TIMES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Exports to clean, each mapped to the parsers for its string columns.
PARSERS: dict[str, dict[str, Callable[[str], Column]]] = {
    "raw_orders": dict.fromkeys(ORDER_TIMES, parse_time),
    "raw_order_items": {"price": parse_amount, "freight_value": parse_amount},
    "raw_payments": {
        "payment_installments": parse_whole_number,
        "payment_value": parse_amount,
    },
    "raw_customers": {},
    "raw_products": {},
    "raw_sellers": {},
}


def delivery_days() -> Column:
    """Return the fractional days between purchase and delivery to the customer."""
    return days_between("order_purchase_timestamp", "order_delivered_customer_date")


def _with_parsed_values(raw_df: DataFrame, export_name: str) -> DataFrame:
    """Parse an export's timestamp and numeric columns. Unparseable values become null; no rows are dropped."""
    parsers = PARSERS.get(export_name)
    return (
        raw_df.withColumns({column: parse(column) for column, parse in parsers.items()})
        if parsers
        else raw_df
    )


def _with_derived_columns(parsed_df: DataFrame, export_name: str) -> DataFrame:
    """Add purchase date parts and delivery duration to orders. Other exports are returned unchanged."""
    if export_name != "raw_orders":
        return parsed_df
    purchase_date = utc_date("order_purchase_timestamp")
    return parsed_df.withColumns(
        {
            "order_year": year(purchase_date),
            "order_month": month(purchase_date),
            "order_quarter": quarter(purchase_date),
            "order_date": purchase_date,
            "delivery_days": delivery_days(),
        }
    )


def count_unparseable_cells(raw_df: DataFrame, export_name: str) -> int:
    """Count the non-null cells that fail to parse, ignoring duplicate rows."""
    failures = (
        col(column).isNotNull() & parse(column).isNull()
        for column, parse in PARSERS[export_name].items()
    )
    counts_df = raw_df.withColumn(
        "_cells", sum((failure.cast("int") for failure in failures), lit(0))
    )
    return (
        counts_df.filter(col("_cells") > 0)
        .distinct()
        .agg(zeroifnull(F.sum("_cells")))
        .first()[0]
    )


def deduplicate_wide_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``. Intended for wide rows that are cheap to rescan.

    The first pass shuffles only hashes. If the duplicate hashes are few enough to broadcast, only their rows are
    shuffled and compared. The remaining rows keep their partitioning and order, which also compresses better.
    """
    hashed_df = rows.withColumn(
        "_row_hash", xxhash64(*(f"`{name.replace('`', '``')}`" for name in columns))
    )
    dup_hashes_df = materialize(
        hashed_df.groupBy("_row_hash")
        .count()
        .filter(col("count") > 1)
        .select("_row_hash")
    )
    if dup_hashes_df.count() > MAX_BROADCAST_KEYS:
        return rows.dropDuplicates(list(columns))
    unique_df, candidates_df = (
        hashed_df.join(broadcast(dup_hashes_df), "_row_hash", how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(candidates_df.dropDuplicates(list(columns))).drop(
        "_row_hash"
    )


def clean(raw_df: DataFrame, export_name: str) -> DataFrame:
    """Remove exact duplicate rows from an export, parse its values and add derived columns."""
    return _with_derived_columns(
        _with_parsed_values(deduplicate_wide_rows(raw_df, raw_df.columns), export_name),
        export_name,
    )


def parse_and_deduplicate(
    raw_df: DataFrame, export_name: str, whole_rows: bool = False
) -> DataFrame:
    """Parse an export and deduplicate it by key. Reviews have no key and are returned unchanged.

    Deduplication uses only the key and runs after parsing, so a query scans only the columns it needs and
    shuffles them as compact types. Set ``whole_rows`` when reading every column to find duplicates eagerly.
    """
    if export_name not in EXPORT_KEYS:
        return raw_df
    df = _with_parsed_values(raw_df, export_name)
    key = EXPORT_KEYS[export_name]
    return _with_derived_columns(
        deduplicate_wide_rows(df, key) if whole_rows else df.dropDuplicates(key),
        export_name,
    )
