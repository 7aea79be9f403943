"""Tests that incremental loads match batch results regardless of micro-batch boundaries or failure points."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_by_key,
    collect_rows,
)
from tillsight.errors import MissingInputError
from tillsight.sources.exports import stream_export
from tillsight.sources.store import table_path
from tillsight.sources.versions import VersionedTable
from tillsight.streaming import ledger
from tillsight.streaming.orders import load_clean_orders
from tillsight.streaming.sales import load_fact_sales, load_monthly_sales
from tillsight.warehouse import open_warehouse

N_BATCHES = 3


class Inbox:
    """A streaming source directory that receives an export's rows as one Parquet file per micro-batch."""

    def __init__(self, spark, folder, source, export_name):
        folder.mkdir()
        self._folder = folder
        self._rows = pq.read_table(table_path(source, export_name))
        self.stream = stream_export(spark, str(folder), export_name, files_per_batch=1)

    def deliver(self, *batch_ids):
        for batch_id in batch_ids:
            rows = self._rows.take(
                list(range(batch_id % N_BATCHES, len(self._rows), N_BATCHES))
            )
            pq.write_table(rows, self._folder / f"{batch_id}.parquet")


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that fails the named table's next versioned write, before or after the data is written."""

    def inject_failure(table_name, after_writing):
        original_write = VersionedTable.write

        def write_with_failure(table, *args, **kwargs):
            if after_writing or not table.folder.endswith(table_name):
                original_write(table, *args, **kwargs)
            if table.folder.endswith(table_name):
                monkeypatch.undo()
                raise InterruptedError

        monkeypatch.setattr(VersionedTable, "write", write_with_failure)

    return inject_failure


def test_clean_orders_load_handles_late_duplicates_and_restart(
    spark, odd, tmp_path, stop_once
):
    inbox = Inbox(spark, tmp_path / "inbox", odd, "raw_orders")
    output = str(tmp_path / "output")
    assert load_clean_orders(inbox.stream, output).isEmpty()

    inbox.deliver(0, 1, 2, N_BATCHES)
    stop_once("orders", after_writing=True)
    with pytest.raises(StreamingQueryException):
        load_clean_orders(inbox.stream, output)
    assert_same_rows(
        load_clean_orders(inbox.stream, output),
        run_reference_query(odd, "clean_orders"),
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_compaction_failure_causes_no_data_loss_or_duplicates(
    spark, odd, tmp_path, stop_once, after_writing
):
    inbox = Inbox(spark, tmp_path / "inbox", odd, "raw_orders")
    output = str(tmp_path / "output")
    inbox.deliver(*range(5))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ledger, "FAN_IN", 2)
        stop_once("merged-2", after_writing)
        with pytest.raises(StreamingQueryException):
            load_clean_orders(inbox.stream, output)
        orders_df = load_clean_orders(inbox.stream, output)
    assert_same_rows(orders_df, run_reference_query(odd, "clean_orders"))
    assert all(
        "merged-2/version=0" in path or "orders/version=4" in path
        for path in orders_df.inputFiles()
    )


def test_load_raises_when_existing_table_has_no_checkpoint(spark, odd, tmp_path):
    (tmp_path / "output" / "orders" / "version=0").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="progress"):
        load_clean_orders(
            Inbox(spark, tmp_path / "inbox", odd, "raw_orders").stream,
            str(tmp_path / "output"),
        )


def test_sales_keys_are_unique_and_stable(spark, odd, tmp_path, stop_once):
    inbox = Inbox(spark, tmp_path / "inbox", odd, "raw_order_items")

    def load():
        return load_fact_sales(
            inbox.stream, open_warehouse(spark, odd), str(tmp_path / "output")
        )

    inbox.deliver(0)
    initial_rows_by_key = collect_by_key(load(), "sales_key")
    inbox.deliver(1, 2)
    stop_once("fact_sales", after_writing=True)
    with pytest.raises(StreamingQueryException):
        load()

    fact_df = load()
    rows_by_key = collect_by_key(fact_df, "sales_key")
    lines = collect_rows(fact_df.drop("sales_key"))
    assert min(rows_by_key) == 1
    assert all(rows_by_key[key] == line for key, line in initial_rows_by_key.items())
    assert_same_rows(
        lines,
        [
            {name: row[name] for name in lines[0]}
            for row in run_reference_query(odd, "sales_lines")
        ],
    )


def test_monthly_sales_count_each_line_and_order_exactly_once(
    spark, odd, tmp_path, stop_once
):
    inbox = Inbox(spark, tmp_path / "inbox", odd, "raw_order_items")

    def load():
        return load_monthly_sales(
            inbox.stream, open_warehouse(spark, odd), str(tmp_path / "output")
        )

    for batch_id, after_writing in enumerate([False, True]):
        inbox.deliver(batch_id)
        stop_once("monthly_totals", after_writing)
        with pytest.raises(StreamingQueryException):
            load()
    inbox.deliver(2, N_BATCHES)
    assert_same_rows(load(), run_reference_query(odd, "report_monthly_sales"))
