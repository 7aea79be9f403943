"""Helpers for comparing DataFrames with expected rows and with SQL definitions."""

from __future__ import annotations

import datetime
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.definitions import SqlDefinitions
from tillsight.plans.registry import all_jobs, accepts_output
from tillsight.plans.stages import Run
from tillsight.sources.schemas import EXPORT_COLUMNS
from tillsight.sources.store import table_path

DEFINITIONS = SqlDefinitions()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, converting timestamps to naive UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.asDict().items()}
        for row in df.collect()
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def collect_single_row(df: DataFrame) -> dict:
    """Return the only row of a DataFrame, failing unless there is exactly one."""
    (row,) = collect_rows(df)
    return row


def collect_by_key(df: DataFrame, key: str) -> dict[object, dict]:
    """Collect rows into a dict indexed by a key column, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, preserving row order."""
    return [row[name] for row in collect_rows(df)]


def run_reference_query(
    source_dir: str, name: str, definitions: SqlDefinitions = DEFINITIONS
) -> list[dict]:
    """Run the named SQL definition in DuckDB over the exports in a directory and return its rows."""
    with duckdb.connect() as connection:
        for export in EXPORT_COLUMNS:
            connection.read_parquet(table_path(source_dir, export)).create_view(export)
        cursor = connection.execute(definitions.statement(name))
        columns = [description[0] for description in cursor.description]
        rows = cursor.fetchall()
    return [
        dict(
            zip(
                columns,
                (
                    float(value) if isinstance(value, Decimal) else value
                    for value in row
                ),
            )
        )
        for row in rows
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: DataFrame | Sequence[Mapping]
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: Mapping) -> tuple:
        exact_values = [
            repr(value) for name, value in row.items() if name not in float_columns
        ]
        return exact_values, [
            (value is None, value or 0)
            for name, value in row.items()
            if name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def run_concurrently(
    action: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run the action for each name in a thread pool. Exceptions are raised in the test that reads the future's result."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(action, name) for name in names}


def run_jobs(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the named jobs in a shared pipeline run and return a future of each job's rows."""
    jobs, run = all_jobs(), Run(spark)

    def collect_job_rows(name: str) -> list[dict]:
        job = jobs[name]
        return collect_rows(
            job(spark, source_dir, run)
            if accepts_output(job)
            else job(spark, source_dir)
        )

    return run_concurrently(collect_job_rows, names)
