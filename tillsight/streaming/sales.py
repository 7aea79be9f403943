"""Incremental loads of the sales fact table and monthly sales totals from streamed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from tillsight.functions.dates import month_columns
from tillsight.functions.money import round_to_cents
from tillsight.operators import sales, star
from tillsight.operators.cleaning import parse_and_deduplicate
from tillsight.operators.joins import filter_by_keys
from tillsight.operators.numbering import with_surrogate_key
from tillsight.sources import files
from tillsight.sources.literals import small_table
from tillsight.sources.scratch import cached
from tillsight.sources.versions import VersionedTable
from tillsight.streaming.batches import process_available
from tillsight.streaming.ledger import (
    MONTH_COLUMN,
    UNKNOWN_MONTH,
    Ledger,
    with_purchase_month,
)
from tillsight.warehouse import Warehouse

RUNNING_TOTALS_SCHEMA = f"{MONTH_COLUMN} int, sales decimal(38,12), freight decimal(38,12), items bigint, orders bigint"


def _select_order_context(warehouse: Warehouse) -> DataFrame:
    return warehouse.orders.select("order_id", *sales.ORDER_CONTEXT_COLUMNS)


def _build_sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    return with_purchase_month(
        sales.sales_lines(parse_and_deduplicate(items, "raw_order_items"), orders)
    )


def _filter_orders_for_batch(batch_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter to the orders referenced by a batch of items, so the join does not shuffle the full table."""
    return filter_by_keys(orders, batch_df.select("order_id"), batch_df.count())


def load_fact_sales(items: DataFrame, warehouse: Warehouse, folder: str) -> DataFrame:
    """Append new lines from a raw order item stream to the sales fact table in ``folder`` and return the table.

    Each line is written exactly once, even with late duplicates or interrupted runs. Surrogate keys are
    assigned sequentially in batch order and never change.
    """
    orders = warehouse.reusable(
        warehouse.with_known_ids(_select_order_context(warehouse), "customer_id")
    )

    def select_fact_columns(lines: DataFrame) -> DataFrame:
        return lines.select(
            "sales_key",
            *star.LINE_KEY,
            *star.LINE_IDS,
            *star.sales_measures(),
            MONTH_COLUMN,
        )

    schema = select_fact_columns(
        _build_sales_lines(items, orders).withColumn(
            "sales_key", lit(None).cast("bigint")
        )
    ).schema
    ledger = Ledger(items.sparkSession, files.join(folder, "fact_sales"), schema)
    last_key = ledger.read().count()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_key
        if not ledger.has(batch_id):
            cleaned_items = parse_and_deduplicate(
                batch_df, "raw_order_items", whole_rows=True
            )
            validated_items = warehouse.with_known_ids(
                cleaned_items, "seller_id", "product_id"
            )
            batch_lines = with_purchase_month(
                sales.sales_lines(
                    validated_items, _filter_orders_for_batch(batch_df, orders)
                )
            )
            with cached(batch_lines) as lines, cached(
                ledger.unseen(lines, star.LINE_KEY, batch_id)
            ) as new_lines:
                ledger.add(
                    batch_id,
                    select_fact_columns(
                        with_surrogate_key(
                            new_lines, "sales_key", star.LINE_KEY, after=last_key
                        )
                    ),
                )
                last_key += new_lines.count()

    process_available(items, folder, process_batch)
    return ledger.read().drop(MONTH_COLUMN)


def _compute_batch_increments(ledger: Ledger, batch_id: int) -> DataFrame:
    """Compute a committed batch's increments to the running totals. An order is counted only in its first batch."""
    totals = sales.order_totals(ledger.read_latest(), MONTH_COLUMN)
    new_orders = ledger.unseen(totals, ["order_id"], batch_id).select(
        MONTH_COLUMN, lit(1).alias("orders")
    )
    return totals.select(MONTH_COLUMN, "sales", "freight", "items").unionByName(
        new_orders, allowMissingColumns=True
    )


def _get_monthly_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, files.join(folder, "monthly_totals"))


def _read_running_totals(table: VersionedTable, version: int | None) -> DataFrame:
    return (
        small_table(table.spark, [], RUNNING_TOTALS_SCHEMA)
        if version is None
        else table.read(version)
    )


def read_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly report as of the last batch ``load_monthly_sales`` committed. Safe to call during a load."""
    totals_table = _get_monthly_totals_table(spark, folder)
    running_totals = _read_running_totals(totals_table, totals_table.latest_version())
    month_start = make_date(
        (col(MONTH_COLUMN) / 100).cast("int"), col(MONTH_COLUMN) % 100, lit(1)
    )
    amount_exprs = (
        round_to_cents(total).alias(name)
        for name, total in sales.amount_totals().items()
    )
    by_month = running_totals.groupBy(
        *(column.alias(name) for name, column in month_columns(month_start).items())
    )
    report = by_month.agg(
        *amount_exprs,
        F.sum("items").alias("total_items"),
        F.sum("orders").alias("total_orders"),
    )
    return report.orderBy("year", "month")


def load_monthly_sales(
    items: DataFrame, warehouse: Warehouse, folder: str
) -> DataFrame:
    """Update the monthly totals in ``folder`` from a raw order item stream and return the monthly report.

    Each batch writes a new version of the totals by adding its deduplicated lines to the previous version.
    Totals are stored as exact decimals and rounded only for the report.
    """
    spark = items.sparkSession
    orders = warehouse.reusable(_select_order_context(warehouse))

    def build_dated_lines(batch_df: DataFrame, batch_orders: DataFrame) -> DataFrame:
        lines = _build_sales_lines(batch_df, batch_orders).filter(
            col(MONTH_COLUMN) != UNKNOWN_MONTH
        )
        return lines.select(*star.LINE_KEY, "price", "freight_value", MONTH_COLUMN)

    ledger = Ledger(
        spark, files.join(folder, "lines"), build_dated_lines(items, orders).schema
    )
    totals_table = _get_monthly_totals_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not ledger.has(batch_id):
            with cached(
                build_dated_lines(batch_df, _filter_orders_for_batch(batch_df, orders))
            ) as lines:
                ledger.add(batch_id, ledger.unseen(lines, star.LINE_KEY, batch_id))
        if not totals_table.has(batch_id):
            subtotals = _read_running_totals(
                totals_table, batch_id - 1 if batch_id else None
            )
            subtotals = subtotals.unionByName(
                _compute_batch_increments(ledger, batch_id)
            )
            sum_exprs = (
                F.sum(name).alias(name) for name in subtotals.drop(MONTH_COLUMN).columns
            )
            totals_table.write(
                batch_id, subtotals.groupBy(MONTH_COLUMN).agg(*sum_exprs)
            )

    process_available(items, folder, process_batch)
    return read_monthly_sales(spark, folder)
