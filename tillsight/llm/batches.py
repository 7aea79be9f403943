"""Utilities for running NumPy code over size-limited Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.arrays import group_start_mask, counts_to_offsets

Batches = Iterator[pa.RecordBatch]
BatchFunction = Callable[[pa.RecordBatch], Sequence]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
BATCH_BYTES = 1 << 20
BATCH_ROWS = 2048


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already configures a limit."""
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY,
        spark.conf.get(ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES)),
    )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[Sequence]], columns: str
) -> DataFrame:
    """Apply ``func`` to each partition. Each result it yields has one array or list per field in the DDL ``columns``."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            pa.record_batch(list(result), arrow_schema) for result in func(batches)
        )
        # Python workers are reused across tasks and would otherwise retain freed memory that the JVM needs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame,
    func: BatchFunction,
    columns: str,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete rows containing about ``batch_bytes`` of text."""
    return map_partitions(
        df,
        lambda batches: map(
            func, split_batches_by_bytes(batches, text_column, batch_bytes)
        ),
        columns,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: BatchFunction,
    columns: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Apply ``func`` to complete groups, about ``batch_rows`` rows at a time. The caller must limit group size."""
    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_partitions(
        partitioned_df,
        lambda batches: map(func, _rebatch_by_group(batches, keys, batch_rows)),
        columns,
    )


def broadcast_with_code(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(obj))


class _PickledByValue:
    def __init__(self, obj: object) -> None:
        self._pickled = cloudpickle.dumps(obj)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def split_batches_by_bytes(
    batches: Batches, text_column: str = "text", batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries into slices with about ``batch_bytes`` of data in ``text_column``."""
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch[text_column]).fill_null(0).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(group_start_mask(byte_offsets // batch_bytes))
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*split_points, len(batch)])
        )


def split_batches_by_rows(batches: Batches, n_rows: int) -> Batches:
    """Split batches into slices of at most ``n_rows`` rows."""
    return (
        batch.slice(start, n_rows)
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _rebatch_by_group(
    batches: Batches, keys: Sequence[str], n_rows: int = BATCH_ROWS
) -> Batches:
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        group_starts = np.flatnonzero(group_start_mask(*columns_to_numpy(batch, *keys)))
        split_points = group_starts[group_start_mask(group_starts // n_rows)]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(split_points)
        )
        remainder = [batch.slice(split_points[-1])]
    yield from remainder


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
