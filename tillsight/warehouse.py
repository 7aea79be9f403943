"""Input tables for reports and models, backed by raw exports or a materialized star schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.dates import date_from_key, utc_date
from tillsight.operators import sales, star
from tillsight.operators.cleaning import parse_and_deduplicate
from tillsight.operators.joins import nullify_orphan_keys
from tillsight.session import enable_skew_splitting, map_concurrently
from tillsight.sources import files
from tillsight.sources.exports import read_export_lazily
from tillsight.sources.scratch import materialize
from tillsight.sources.store import COMPRESSION, Store, table_path

LARGEST_EXPORTS = ("raw_orders", "raw_order_items")


class Warehouse(ABC):
    """Lazy views of cleaned marketplace data, linked by natural keys.

    ``items`` has one row per order line. ``lines`` inner-joins items to orders to add the customer
    and purchase date, and ``order_totals`` aggregates lines by order. These three may contain orphan
    customer, product or seller keys, because most queries join those dimensions anyway; queries that
    do not should call ``with_known_ids``.
    """

    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    lines: DataFrame
    order_totals: DataFrame

    @abstractmethod
    def with_known_ids(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Replace orphan keys with null in the given customer, product or seller ID columns."""

    @abstractmethod
    def reusable(self, view: DataFrame) -> DataFrame:
        """Return a view of these tables, materialized if needed to make repeated reads cheap."""

    @abstractmethod
    def star_table(self, name: str) -> DataFrame:
        """Return one of the eight star schema tables, including its surrogate keys."""

    def countable_lines(self) -> DataFrame:
        """Return ``lines`` for product and seller counts: orphan IDs are null and valid IDs may be surrogate keys."""
        return self.lines

    def whole_sales_fact(self) -> DataFrame:
        """Return the sales fact table for callers that read every column and do not benefit from lazy evaluation."""
        return self.star_table("fact_sales")


class ExportWarehouse(Warehouse):
    """Views over cleaned exports. Surrogate keys are computed only when a star schema table is requested."""

    def __init__(self, read_clean_export: Callable[[str], DataFrame]) -> None:
        self._export = cache(read_clean_export)

    customers = property(lambda self: self._export("raw_customers"))
    sellers = property(lambda self: self._export("raw_sellers"))
    orders = property(lambda self: self._export("raw_orders"))
    items = property(lambda self: self._export("raw_order_items"))
    payments = property(lambda self: self._export("raw_payments"))
    reviews = property(lambda self: self._export("raw_reviews"))

    @cached_property
    def products(self) -> DataFrame:
        return star.translate_products(
            self._export("raw_products"), self._export("raw_translation")
        )

    @cached_property
    def lines(self) -> DataFrame:
        return sales.sales_lines(self.items, self.orders)

    @cached_property
    def order_totals(self) -> DataFrame:
        # Both sides are unique on order_id and already partitioned by it, so the join needs no shuffle.
        return sales.order_totals(self.items).join(
            self.orders.select("order_id", *sales.ORDER_CONTEXT_COLUMNS), "order_id"
        )

    def with_known_ids(self, df: DataFrame, *id_columns: str) -> DataFrame:
        export_by_key = {
            "customer_id": "raw_customers",
            "product_id": "raw_products",
            "seller_id": "raw_sellers",
        }
        for natural_key in id_columns:
            df = nullify_orphan_keys(
                df, self._export(export_by_key[natural_key]), natural_key
            )
        return df

    def countable_lines(self) -> DataFrame:
        # To reduce shuffle size, replace each natural key with its surrogate key before the next join, and join orders last.
        items = self.items
        for dimension, natural_key in (
            ("dim_seller", "seller_id"),
            ("dim_product", "product_id"),
        ):
            keyed_items = star.with_dimension_key(
                items, self.star_table(dimension), dimension
            )
            items = keyed_items.drop(natural_key).withColumnRenamed(
                star.PRIMARY_KEYS[dimension], natural_key
            )
        return sales.sales_lines(items, self.orders)

    def reusable(self, view: DataFrame) -> DataFrame:
        return materialize(view, COMPRESSION)

    def star_table(self, name: str) -> DataFrame:
        builders = {
            "dim_customer": lambda: star.dim_customer(self.customers),
            "dim_product": lambda: star.dim_product(self.products),
            "dim_seller": lambda: star.dim_seller(self.sellers),
            "dim_date": lambda: star.dim_date(self.orders),
            "dim_order": lambda: star.dim_order(self.orders),
            "fact_sales": lambda: self._sales_fact(self.items, self.orders),
            "fact_payments": lambda: star.fact_payments(self.payments),
            "fact_reviews": lambda: star.fact_reviews(self.reviews),
        }
        return builders[name]()

    def whole_sales_fact(self) -> DataFrame:
        views = self.items, self.orders.select("order_id", *sales.ORDER_CONTEXT_COLUMNS)
        return self._sales_fact(
            *map_concurrently(self.items.sparkSession, self.reusable, views)
        )

    def _sales_fact(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        return star.fact_sales(
            items, orders, *map(self.star_table, star.SALES_DIMENSIONS)
        )


class StarWarehouse(Warehouse):
    """Views over a materialized star schema, with cleaning and foreign key validation already applied."""

    def __init__(self, store: Store) -> None:
        self._table = cache(store.read)

    customers = property(lambda self: self._table("dim_customer"))
    products = property(lambda self: self._table("dim_product"))
    sellers = property(lambda self: self._table("dim_seller"))
    payments = property(lambda self: self._table("fact_payments"))
    reviews = property(lambda self: self._table("fact_reviews"))

    @cached_property
    def orders(self) -> DataFrame:
        return self._table("dim_order").withColumn(
            "order_date", utc_date("order_purchase_timestamp")
        )

    @cached_property
    def items(self) -> DataFrame:
        return self.lines.drop(*sales.ORDER_CONTEXT_COLUMNS)

    @cached_property
    def lines(self) -> DataFrame:
        order_date = date_from_key(col("order_date_key")).alias("order_date")
        return self._table("fact_sales").select(
            *star.LINE_KEY, *star.LINE_IDS, "price", "freight_value", order_date
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        return sales.order_totals(self.lines, *sales.ORDER_CONTEXT_COLUMNS)

    def with_known_ids(self, df: DataFrame, *id_columns: str) -> DataFrame:
        return df

    def reusable(self, view: DataFrame) -> DataFrame:
        return view

    def star_table(self, name: str) -> DataFrame:
        return self._table(name)


def has_star_schema(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a star schema rather than raw exports."""
    return files.exists(spark, table_path(folder, "fact_sales"))


def open_warehouse(
    spark: SparkSession, source: str, whole_rows: bool = False
) -> Warehouse:
    """Open a directory containing either a materialized star schema or raw Parquet exports.

    Set ``whole_rows`` for jobs that read nearly all order and item columns: it saves a shuffle at the cost of a key scan.
    """
    enable_skew_splitting(spark)
    if has_star_schema(spark, source):
        return StarWarehouse(Store(spark, source))

    def read_clean_export(name: str) -> DataFrame:
        return parse_and_deduplicate(
            read_export_lazily(spark, source, name),
            name,
            whole_rows and name in LARGEST_EXPORTS,
        )

    return ExportWarehouse(read_clean_export)
