"""Merge newer exports into a published star schema."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.errors import DataQualityError, MissingInputError
from tillsight.operators import merging, star
from tillsight.operators.joins import union_with_source_name
from tillsight.plans.loading import validate_warehouse
from tillsight.session import map_concurrently
from tillsight.sources import files
from tillsight.sources.literals import small_table
from tillsight.sources.store import Store
from tillsight.sources.versions import VersionedTable
from tillsight.warehouse import StarWarehouse, open_warehouse


class VersionedStarSchema:
    """Star schema snapshots. A versioned pointer table tracks the current one, so all tables switch atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._editions = Store(spark, files.join(folder, "editions"))
        self._pointer = VersionedTable(spark, files.join(folder, "current"))

    def current(self) -> Store | None:
        """Return the published snapshot, if any. Its folder can be used as the source for any job."""
        if self._pointer.latest_version() is None:
            return None
        return self._editions.zone(self._pointer.latest().first().edition)

    def draft(self) -> Store:
        """Return an empty staging snapshot that is not visible to readers."""
        return self._editions.zone(uuid.uuid4().hex)

    def publish(self, staging: Store) -> None:
        """Promote a staging snapshot to the current snapshot."""
        self._pointer.publish(
            small_table(
                staging.spark, [[staging.folder.rpartition("/")[2]]], "edition string"
            )
        )


def _merge_table(name: str, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    if name == "dim_date":
        return merging.merge_by_natural_key(existing, incoming, ["date_key"])
    if name in star.NATURAL_KEYS:
        return merging.merge_with_surrogate_keys(
            existing, incoming, star.NATURAL_KEYS[name]
        )
    return merging.merge_keyless_rows(existing, incoming)


def update_warehouse(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge source exports into the star schema published in ``output``, preserving all existing keys.

    All eight tables are written to a new snapshot, which is published only if key validation passes. An
    interrupted run leaves the previous snapshot current. Creates the warehouse if the folder is empty.
    Returns the change counts per table.
    """
    if not output:
        raise MissingInputError(
            "An update needs the output folder that holds the published warehouse"
        )
    target = VersionedStarSchema(spark, output)
    warehouse = open_warehouse(spark, source, whole_rows=True)
    previous = target.current()
    staging = target.draft()

    def merge_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        def merge_and_write(name: str) -> DataFrame:
            merged = _merge_table(
                name,
                previous.read(name) if previous else tables[name].limit(0),
                tables[name],
            )
            staging.write(name, merged.drop(merging.CHANGE_TYPE_COLUMN))
            return merging.count_changes(merged)

        return dict(zip(tables, map_concurrently(spark, merge_and_write, tables)))

    independent_tables = [
        name for name in star.PRIMARY_KEYS if name not in ("dim_date", "fact_sales")
    ]
    change_counts = merge_tables(
        {name: warehouse.star_table(name) for name in independent_tables}
    )
    sales = star.fact_sales(
        warehouse.items, warehouse.orders, *map(staging.read, star.SALES_DIMENSIONS)
    )
    change_counts |= merge_tables(
        {"dim_date": star.dim_date(StarWarehouse(staging).orders), "fact_sales": sales}
    )

    failed = (
        validate_warehouse(spark, staging.folder, staging.path("checks"))
        .filter(col("status") == "FAILED")
        .collect()
    )
    if failed:
        raise DataQualityError(
            f"The merged warehouse was not published, because key checks failed: {failed}"
        )
    target.publish(staging)
    return union_with_source_name(change_counts, "table_name")
