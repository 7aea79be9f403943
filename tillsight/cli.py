"""CLI for listing and running jobs, executing SQL files and incrementally ingesting new files."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import DataQualityError, MissingInputError
from tillsight.plans.registry import all_jobs, accepts_output
from tillsight.plans.serving import run_sql_file
from tillsight.session import build_session
from tillsight.sources.exports import stream_export
from tillsight.sources.store import Store
from tillsight.streaming.orders import load_clean_orders
from tillsight.streaming.sales import load_fact_sales, load_monthly_sales
from tillsight.warehouse import open_warehouse

LINE_ITEM_LOADERS = {"fact_sales": load_fact_sales, "monthly_sales": load_monthly_sales}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = all_jobs()[arguments.job]
    if accepts_output(job):
        return job(spark, arguments.source, arguments.output)
    result_df = job(spark, arguments.source)
    return (
        Store(spark, arguments.output).write(arguments.job, result_df)
        if arguments.output
        else result_df
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return run_sql_file(spark, arguments.source, arguments.file)


def _load_orders(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return load_clean_orders(
        stream_export(spark, arguments.inbox, "raw_orders"), arguments.output
    )


def _load_line_items(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    items_df = stream_export(spark, arguments.inbox, "raw_order_items")
    return LINE_ITEM_LOADERS[arguments.table](
        items_df, open_warehouse(spark, arguments.source), arguments.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=None)
    source_kwargs = {
        "help": "folder with the raw exports as Parquet, or with a built star schema"
    }
    inbox_kwargs = {"help": "folder in which Parquet files arrive"}
    output_kwargs = {"help": "folder that holds the table and the progress of its load"}

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="one of the listed jobs"
    )
    run_parser.add_argument("source", **source_kwargs)
    run_parser.add_argument("--output", help="folder for the stored results")
    run_parser.set_defaults(action=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", help="run a SQL file over the star tables"
    )
    sql_parser.add_argument("file", help="UTF-8 file with one statement")
    sql_parser.add_argument("source", **source_kwargs)
    sql_parser.set_defaults(action=_run_sql)

    orders_parser = subparsers.add_parser(
        "load-orders", help="add newly arrived orders to the clean order table"
    )
    orders_parser.add_argument("inbox", **inbox_kwargs)
    orders_parser.add_argument("output", **output_kwargs)
    orders_parser.set_defaults(action=_load_orders)

    lines_parser = subparsers.add_parser(
        "load-lines", help="add newly arrived order lines to a table"
    )
    lines_parser.add_argument("table", choices=LINE_ITEM_LOADERS)
    lines_parser.add_argument("inbox", **inbox_kwargs)
    lines_parser.add_argument("source", **source_kwargs)
    lines_parser.add_argument("output", **output_kwargs)
    lines_parser.set_defaults(action=_load_line_items)

    for subparser in (run_parser, sql_parser, orders_parser, lines_parser):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.action is None:
        for name, job in all_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        result_df = arguments.action(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except (
        MissingInputError,
        DataQualityError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    if result_df.columns:
        result_df.show(arguments.rows, truncate=False)
    return 0
