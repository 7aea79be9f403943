"""Scratch storage in the cluster's shared checkpoint folder, where results survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. In local mode, create one under the SQL warehouse if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    folder = files.join(
        spark.conf.get("spark.sql.warehouse.dir"),
        f"tillsight-checkpoints-{uuid.uuid4().hex}",
    )
    files.make_temporary_folder(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return files.join(
        _work_folder.get() or get_checkpoint_root(spark),
        f"tillsight-{label}-{uuid.uuid4().hex}",
    )


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared folder, unless one is already set."""
    sc = spark.sparkContext
    folder = get_checkpoint_root(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving its partitioning and row order."""
    enable_checkpoints(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back. The table is deleted on application exit.

    Like a checkpoint, this truncates lineage and survives executor loss. Unlike a checkpoint, it allows
    column pruning on later reads and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = make_unique_path(spark, "scratch")
    files.make_temporary_folder(spark, path)
    frame.write.mode("append").parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    with files.short_lived_folder(spark, get_checkpoint_root(spark)) as folder:
        build_context = copy_context()
        build_context.run(_work_folder.set, folder)
        return materialize(build_context.run(build))
