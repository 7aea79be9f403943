"""Checkpointed micro-batch processing for incremental loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.errors import MissingInputError
from tillsight.session import enable_skew_splitting
from tillsight.sources import files


def process_available(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` on each micro-batch since the last run, checkpointing under ``folder``."""
    spark = stream.sparkSession
    checkpoint_path = files.join(folder, "progress")
    if any(files.list_entries(spark, folder)) and not files.exists(
        spark, checkpoint_path
    ):
        # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as already committed.
        raise MissingInputError(
            f"{folder} holds data but not the progress of its load; start in an empty folder"
        )
    enable_skew_splitting(spark)
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
