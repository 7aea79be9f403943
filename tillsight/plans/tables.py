"""Jobs that compute individual warehouse tables on demand and upsert the order dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import MissingInputError
from tillsight.operators import merging, star
from tillsight.operators.cleaning import parse_and_deduplicate
from tillsight.sources.exports import read_export
from tillsight.sources.versions import VersionedTable
from tillsight.warehouse import open_warehouse


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated orders with parsed timestamps, calendar columns and delivery duration."""
    return parse_and_deduplicate(read_export(spark, source, "raw_orders"), "raw_orders")


def dim_customer(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer dimension."""
    return open_warehouse(spark, source).star_table("dim_customer")


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Return the product dimension, with English category names."""
    return open_warehouse(spark, source).star_table("dim_product")


def dim_seller(spark: SparkSession, source: str) -> DataFrame:
    """Return the seller dimension."""
    return open_warehouse(spark, source).star_table("dim_seller")


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the date dimension, covering every day from the first purchase to the last."""
    return open_warehouse(spark, source).star_table("dim_date")


def dim_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the order dimension, with status, lifecycle timestamps and delivery duration."""
    return open_warehouse(spark, source).star_table("dim_order")


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales fact table: one row per order line, with dimension keys and amounts."""
    return open_warehouse(spark, source, whole_rows=True).whole_sales_fact()


def fact_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return the payment fact table."""
    return open_warehouse(spark, source).star_table("fact_payments")


def fact_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return the review fact table, excluding comment text."""
    return open_warehouse(spark, source).star_table("fact_reviews")


def upsert_dim_order(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert source orders into the versioned order dimension in ``output``, preserving surrogate keys.

    The result is published as a new version, so an interrupted run leaves either the old table or the new one.
    Returns the merged rows with their ``change_type``. Creates the dimension if the folder is empty.
    """
    if not output:
        raise MissingInputError(
            "An upsert needs the output folder that holds the order dimension"
        )
    table = VersionedTable(spark, output)
    orders = open_warehouse(spark, source).orders
    existing = (
        star.dim_order(orders.limit(0))
        if table.latest_version() is None
        else table.latest()
    )
    merged = merging.merge_with_surrogate_keys(
        existing, orders, star.NATURAL_KEYS["dim_order"]
    )
    table.publish(merged.drop(merging.CHANGE_TYPE_COLUMN))
    return merged
