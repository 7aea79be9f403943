"""Read and write named Parquet tables in a directory."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.errors import MissingInputError
from tillsight.session import map_concurrently
from tillsight.sources import files

log = logging.getLogger(__name__)

# Tables consist mostly of unique IDs, which Spark's default codec does not compress.
COMPRESSION = "zstd"


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path for the named table in ``folder``."""
    return files.join(folder, f"{name}.parquet")


class Store:
    """Parquet table store that overwrites existing tables and reads only fully written ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._schemas: dict[str, StructType] = {}

    def path(self, *parts: str) -> str:
        """Return a path inside the store for non-table artifacts."""
        return files.join(self.folder, *parts)

    def zone(self, name: str) -> Store:
        """Return a store rooted at the named subdirectory."""
        return Store(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return files.is_complete(self.spark, table_path(self.folder, name))

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``MissingInputError`` if it is missing or partially written."""
        if not self.has(name):
            raise MissingInputError(f"No complete table '{name}' in {self.folder}")
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(table_path(self.folder, name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(
            table_path(self.folder, name), compression=COMPRESSION
        )
        log.info("Wrote %s", table_path(self.folder, name))
        self._schemas[name] = df.schema
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables concurrently and return DataFrames backed by the written files."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))
