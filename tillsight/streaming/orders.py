"""Incremental cleaning and deduplication of order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.operators.cleaning import parse_and_deduplicate
from tillsight.sources import files
from tillsight.sources.scratch import cached
from tillsight.streaming.batches import process_available
from tillsight.streaming.ledger import MONTH_COLUMN, Ledger, with_purchase_month


def _clean_orders(orders: DataFrame) -> DataFrame:
    return with_purchase_month(parse_and_deduplicate(orders, "raw_orders"))


def load_clean_orders(orders: DataFrame, folder: str) -> DataFrame:
    """Append new orders from a raw stream to the cleaned table in ``folder`` and return the table.

    Each order is written exactly once, even with late duplicates or interrupted runs.
    """
    ledger = Ledger(
        orders.sparkSession, files.join(folder, "orders"), _clean_orders(orders).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not ledger.has(batch_id):
            with cached(_clean_orders(batch_df)) as cleaned_orders:
                ledger.add(
                    batch_id, ledger.unseen(cleaned_orders, ["order_id"], batch_id)
                )

    process_available(orders, folder, process_batch)
    return ledger.read().drop(MONTH_COLUMN)
