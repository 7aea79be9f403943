"""Batch and streaming readers for raw Parquet exports."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import StructType

from tillsight.errors import DataQualityError, MissingInputError
from tillsight.functions.dates import as_utc
from tillsight.sources import files
from tillsight.sources.schemas import (
    EXPORT_COLUMNS,
    export_schema,
    normalize_column_name,
)
from tillsight.sources.store import table_path


@lru_cache
def _file_schema(spark: SparkSession, file: files.FileEntry) -> StructType:
    """Return a file's schema, cached by path, size and mtime because reading the footer triggers a Spark job."""
    return spark.read.parquet(file.path).schema


def read_raw_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with its original column names and types."""
    path = table_path(folder, name)
    first_file = next(files.walk(spark, path), None)
    if first_file is None:
        raise MissingInputError(f"No export at {path}")
    return spark.read.schema(_file_schema(spark, first_file)).parquet(path)


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with normalized column names and the declared types, without cleaning rows or values."""
    return _conform_to_schema(read_raw_export(spark, folder, name), name)


def read_export_lazily(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Like ``read_export``, but defer the error for a missing export until a query scans it.

    Spark eliminates unused joins, so a job does not need an export that it references but never reads.
    """
    try:
        return read_export(spark, folder, name)
    except MissingInputError as error:
        if not any(
            files.exists(spark, table_path(folder, export_name))
            for export_name in EXPORT_COLUMNS
        ):
            raise
        error_expr = raise_error(lit(str(error)))
        columns = (
            error_expr.cast(data_type).alias(column)
            for column, data_type in EXPORT_COLUMNS[name].items()
        )
        return spark.range(1).filter(error_expr.isNull()).select(*columns)


def _conform_to_schema(export: DataFrame, name: str) -> DataFrame:
    """Normalize an export's column names and cast the declared columns to their expected types."""
    normalized_names = [normalize_column_name(column) for column in export.columns]
    if normalized_names != export.columns:
        export = export.toDF(*normalized_names)
    expected_types = EXPORT_COLUMNS[name]
    actual_types = dict(export.dtypes)
    if missing := [column for column in expected_types if column not in actual_types]:
        raise DataQualityError(f"Export {name} lacks the columns {missing}")
    casts = {
        column: _cast_column(column, actual_types[column], expected_type)
        for column, expected_type in expected_types.items()
        if actual_types[column] != expected_type
    }
    return export.withColumns(casts) if casts else export


def _cast_column(column: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("timestamp_ntz", "timestamp"):
        return as_utc(col(column))
    return col(column).cast(target_type)


def stream_export(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an export's Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(export_schema(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
