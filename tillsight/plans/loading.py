"""Warehouse ETL jobs: ingest, validate and clean landing CSV files, then load a star schema into the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillsight.operators import cleaning, quality, star
from tillsight.operators.joins import (
    broadcast_if_small,
    union_all,
    union_with_source_name,
)
from tillsight.operators.quality import Relationship
from tillsight.plans.stages import Run, stage
from tillsight.session import map_concurrently
from tillsight.sources import catalog, csv_files, files
from tillsight.sources.exports import read_raw_export, read_export
from tillsight.sources.literals import small_table
from tillsight.sources.schemas import EXPORT_COLUMNS
from tillsight.sources.store import Store
from tillsight.warehouse import ExportWarehouse, Warehouse, has_star_schema

PROCESSED_ZONE = "processed"
CLEAN_ZONE = "clean"
STAR_ZONE = "star"
NAMESPACE_SETTING = "spark.tillsight.namespace"
DEFAULT_NAMESPACE = "tillsight"
SINGLE_LINE_SETTING = "spark.tillsight.singleLineExports"

RAW_RELATIONSHIPS = [
    Relationship("raw_orders", "customer_id", "raw_customers", "customer_id"),
    Relationship("raw_order_items", "order_id", "raw_orders", "order_id"),
    Relationship("raw_order_items", "product_id", "raw_products", "product_id"),
    Relationship("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    Relationship("raw_payments", "order_id", "raw_orders", "order_id"),
    Relationship("raw_reviews", "order_id", "raw_orders", "order_id"),
    Relationship(
        "raw_translation",
        "product_category_name",
        "raw_products",
        "product_category_name",
    ),
]
FOREIGN_KEYS = [
    Relationship("fact_sales", "customer_key", "dim_customer", "customer_key"),
    Relationship("fact_sales", "product_key", "dim_product", "product_key"),
    Relationship("fact_sales", "seller_key", "dim_seller", "seller_key"),
    Relationship("fact_sales", "order_date_key", "dim_date", "date_key"),
]
# Skip key checks for dim_order because no fact table references its primary key.
CHECKED_TABLES = [table for table in star.PRIMARY_KEYS if table != "dim_order"]


def _summarize_table(name: str, table: DataFrame, *agg_exprs: Column) -> DataFrame:
    return table.agg(
        lit(name).alias("table_name"), count("*").alias("row_count"), *agg_exprs
    )


@stage
def ingest_raw_files(spark: SparkSession, landing: str, run: Run) -> DataFrame:
    """Copy each landing CSV dataset unchanged to the processed zone and report its row and column counts.

    ``spark.tillsight.singleLineExports`` is a comma-separated list of datasets with no multiline fields.
    Their files are splittable, so multiple tasks can read each one in parallel.
    """
    datasets = csv_files.find_data_sets(spark, landing)
    single_line_datasets = {
        name.strip() for name in spark.conf.get(SINGLE_LINE_SETTING, "").split(",")
    }
    processed_zone = run.zone(PROCESSED_ZONE)

    def ingest_dataset(name: str) -> DataFrame:
        table = processed_zone.write(
            name,
            csv_files.read_data_set(
                spark, name, datasets[name], name in single_line_datasets
            ),
        )
        return _summarize_table(
            name, table, lit(len(table.columns)).alias("column_count")
        )

    return run.write(
        "ingest_raw_files", union_all(map_concurrently(spark, ingest_dataset, datasets))
    )


@stage
def profile_raw_tables(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Profile each export before cleaning: size, duplicate rows and missing values per column."""

    def profile_table(name: str) -> DataFrame:
        return quality.profile(read_raw_export(spark, source, name), name)

    return run.write(
        "profile_raw_tables",
        union_all(map_concurrently(spark, profile_table, EXPORT_COLUMNS)),
    )


@stage
def validate_raw_relationships(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Check referential integrity between the exports and report orphan keys."""
    exports = map_concurrently(
        spark, lambda name: read_export(spark, source, name), EXPORT_COLUMNS
    )
    report = quality.check_relationships(
        dict(zip(EXPORT_COLUMNS, exports)), RAW_RELATIONSHIPS
    )
    return run.write("validate_raw_relationships", report)


@stage
def clean_raw_tables(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Deduplicate and cast six exports, write them to the clean zone, and report dropped rows and nulled values."""
    clean_zone = run.zone(CLEAN_ZONE)

    def clean_table(name: str) -> tuple[str, int, int, int, int]:
        export_df = read_export(spark, source, name)
        rows_in = export_df.count()
        rows_out = clean_zone.write(name, cleaning.clean(export_df, name)).count()
        return (
            name,
            rows_in,
            rows_out,
            rows_in - rows_out,
            cleaning.count_unparseable_cells(export_df, name),
        )

    schema = "table_name string, rows_in bigint, rows_out bigint, duplicates_removed bigint, values_nulled bigint"
    return run.write(
        "clean_raw_tables",
        small_table(
            spark, map_concurrently(spark, clean_table, cleaning.PARSERS), schema
        ),
    )


def write_star_tables(warehouse: Warehouse, store: Store) -> None:
    """Write the eight star schema tables from stored exports. ``fact_sales`` uses the written dimensions' surrogate keys."""
    independent_tables = [name for name in star.PRIMARY_KEYS if name != "fact_sales"]
    map_concurrently(
        store.spark,
        lambda name: store.write(name, warehouse.star_table(name)),
        independent_tables,
    )
    customers, products, sellers = map(store.read, star.SALES_DIMENSIONS)
    dimensions = customers, products, broadcast_if_small(sellers)
    uniqueness_checks = map_concurrently(
        store.spark,
        lambda name: star.has_unique_ids(store.read(name), name),
        star.SALES_DIMENSIONS,
    )
    store.write(
        "fact_sales",
        star.fact_sales(
            warehouse.items,
            warehouse.orders,
            *dimensions,
            unique_ids=all(uniqueness_checks),
        ),
    )


@stage
def build_star_schema(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Write five dimension and three fact tables to the star zone, and report their row counts and key ranges."""
    clean_raw_tables(spark, source, run)
    clean_zone = run.zone(CLEAN_ZONE)
    star_zone = run.zone(STAR_ZONE)
    warehouse = ExportWarehouse(
        lambda name: (
            clean_zone.read(name)
            if name in cleaning.PARSERS
            else read_export(spark, source, name)
        )
    )
    write_star_tables(warehouse, star_zone)

    def summarize_star_table(name: str) -> DataFrame:
        key = col(star.PRIMARY_KEYS[name]).cast("bigint")
        return _summarize_table(
            name,
            star_zone.read(name),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )

    return run.write(
        "build_star_schema", union_all(map(summarize_star_table, star.PRIMARY_KEYS))
    )


def ensure_star_schema(spark: SparkSession, source: str, run: Run) -> Store:
    """Return the source's store if it already contains a star schema; otherwise build one in this run."""
    if has_star_schema(spark, source):
        return Store(spark, source)
    build_star_schema(spark, source, run)
    return run.zone(STAR_ZONE)


def _check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    column_mapping = {
        "child_table": "table_name",
        "key_column": "column_name",
        "child_rows": "row_count",
        "child_keys": "distinct_keys",
        "parent_keys": "dimension_keys",
        "orphan_keys": "bad_keys",
        "sample_orphans": "sample_bad_keys",
    }
    return (
        quality.check_relationships(tables, FOREIGN_KEYS)
        .drop("parent_table")
        .withColumnsRenamed(column_mapping)
    )


@stage
def validate_warehouse(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Validate the star schema's primary and foreign keys. Sample orphan keys are written to a separate table."""
    star_zone = ensure_star_schema(spark, source, run)
    tables = dict(
        zip(CHECKED_TABLES, map_concurrently(spark, star_zone.read, CHECKED_TABLES))
    )
    fk_checks = run.write("warehouse_foreign_keys", _check_foreign_keys(tables)).drop(
        "sample_bad_keys"
    )
    pk_checks = union_all(
        quality.check_primary_key(tables[name], name, star.PRIMARY_KEYS[name])
        for name in tables
    )
    return run.write(
        "validate_warehouse",
        union_with_source_name(
            {"foreign_key": fk_checks, "primary_key": pk_checks}, "check_type"
        ),
    )


@stage
def load_warehouse(spark: SparkSession, source: str, run: Run) -> DataFrame:
    """Overwrite the star schema tables in the catalog and report row counts for all tables in the namespace."""
    namespace = spark.conf.get(NAMESPACE_SETTING, DEFAULT_NAMESPACE)
    location = files.qualify_path(spark, run.path("catalog"))
    catalog.load_tables(
        ensure_star_schema(spark, source, run),
        list(star.PRIMARY_KEYS),
        namespace,
        location,
    )
    row_counts = (
        _summarize_table(name, spark.table(f"{namespace}.{name}"))
        for name in catalog.list_tables(spark, namespace)
    )
    return run.write("load_warehouse", union_all(row_counts))
