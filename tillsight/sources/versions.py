"""Versioned tables with one directory per version, so an interrupted write never exposes a partial update."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import MissingInputError
from tillsight.sources import files
from tillsight.sources.store import COMPRESSION

PREFIX = "version="


class VersionedTable:
    """Parquet table with numbered versions, each visible to readers only once fully written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def path(self, version: int) -> str:
        """Return the directory for the given version."""
        return files.join(self.folder, f"{PREFIX}{version}")

    def has(self, version: int) -> bool:
        """Return whether the version has been fully written."""
        return files.is_complete(self.spark, self.path(version))

    def latest_version(self) -> int | None:
        """Return the latest complete version number, or ``None`` if there is none."""
        names = (entry.name for entry in files.list_entries(self.spark, self.folder))
        versions = sorted(
            (
                int(name.removeprefix(PREFIX))
                for name in names
                if name.startswith(PREFIX)
            ),
            reverse=True,
        )
        return next(filter(self.has, versions), None)

    def write(
        self, version: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a version, overwriting any partial output from an interrupted attempt."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(
            self.path(version), partitionBy=list(partition_by), compression=COMPRESSION
        )

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        latest = self.latest_version()
        self.write(0 if latest is None else latest + 1, df)

    def read(self, version: int | None) -> DataFrame:
        """Read a version, raising ``MissingInputError`` if it is missing or partially written."""
        if version is None or not self.has(version):
            raise MissingInputError(f"A complete version is missing in {self.folder}")
        return self.spark.read.parquet(self.path(version))

    def latest(self) -> DataFrame:
        """Read the latest complete version."""
        return self.read(self.latest_version())
