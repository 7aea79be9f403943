"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A record set is a directory containing ``shards/`` in the ``framing`` format and a Parquet table ``index/``.
Each task attempt writes uniquely named shards, and only those listed in the index, which Spark commits last,
are valid. Retried and speculative tasks therefore cannot corrupt a record set. Shards are written and read
through PyArrow, so the directory must be on a file system that PyArrow also supports.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from tillsight.errors import MissingInputError
from tillsight.llm.arrays import counts_to_offsets
from tillsight.llm.batches import (
    Batches,
    from_byte_buffer,
    split_batches_by_rows,
    to_list_array,
    map_partitions,
    broadcast_with_code,
    split_batches_by_bytes,
)
from tillsight.llm.encoding import TextEncoder
from tillsight.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    select_texts,
)
from tillsight.llm.framing import CorruptRecordError, frame, decode_record
from tillsight.session import shuffle_partitions
from tillsight.sources import files

ENCODE_BATCH_BYTES = 4 << 20
READ_BATCH_RECORDS = 512


def write_records(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Write one record per document to a new directory, in ascending ``doc_id`` order across the shards.

    ``end_id`` is appended to every document, so a null or empty text encodes to just that id. The index has
    ``doc_id``, ``shard``, the record's byte ``offset`` and ``n_bytes``, its ``n_tokens``, and ``start``, its global
    token offset in the record set. If ``n_shards`` is not set, the session's shuffle settings size the shards.
    """
    spark = docs.sparkSession
    shards_uri = files.qualify_path(docs.sparkSession, files.join(path, "shards"))
    if files.is_complete(spark, files.join(path, "index")):
        raise FileExistsError(f"{path} already holds records.")
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def write_shard(batches: Batches) -> Iterator[Sequence]:
        batches = split_batches_by_bytes(batches, "text", ENCODE_BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        file_system, root = _resolve_filesystem(shards_uri)
        file_system.create_dir(root)
        shard_name = (
            f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.records"
        )
        n_tokens = 0
        with file_system.open_output_stream(f"{root}/{shard_name}") as shard:
            for batch in chain([first_batch], batches):
                sequences = [
                    np.append(ids, end_id)
                    for ids in broadcast_encoder.value.encode(batch["text"])
                ]
                records = list(map(frame, batch["doc_id"].to_pylist(), sequences))
                offsets = shard.tell() + counts_to_offsets(
                    [len(record) for record in records]
                )
                starts = n_tokens + counts_to_offsets([len(ids) for ids in sequences])
                shard.write(b"".join(records))
                n_tokens = starts[-1]
                yield batch["doc_id"], [shard_name] * len(batch), offsets[:-1], np.diff(
                    offsets
                ), starts[:-1], np.diff(starts)

    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    partitioned = (
        texts.repartitionByRange(n_shards, "doc_id")
        if n_shards
        else texts.repartitionByRange("doc_id")
    )
    schema = "doc_id long, shard string, offset long, n_bytes long, start long, n_tokens long"
    entries = stored(
        map_partitions(partitioned.sortWithinPartitions("doc_id"), write_shard, schema)
    )
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("shard")) - col("total")
    shard_starts = stored(
        shard_totals.select("shard", preceding_tokens.alias("earlier"))
    )
    index = entries.join(broadcast_if_small(shard_starts), "shard").withColumn(
        "start", col("start") + col("earlier")
    )
    index.select(*entries.columns).write.parquet(files.join(path, "index"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of a committed record set."""
    if not files.is_complete(spark, files.join(path, "index")):
        raise MissingInputError(f"No finished records in {path}")
    return spark.read.parquet(files.join(path, "index"))


def order_index(index: DataFrame, seed: int | None = None) -> DataFrame:
    """Sort an index by ``doc_id``, or shuffle it deterministically if ``seed`` is given.

    The partition count is fixed because Spark would size partitions by the small index rows, not by the records.
    """
    sort_keys = (
        ["doc_id"] if seed is None else [xxhash64(lit(seed), "doc_id"), "doc_id"]
    )
    return index.repartitionByRange(
        shuffle_partitions(index.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)


def read_records(index: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Read ``(doc_id, start, ids)`` for the given index rows, preserving order. A corrupt record fails the read.

    With ``packed``, ``ids`` is a binary value of little-endian int32s instead of an array, ready to view as a tensor.
    """
    shards_uri = files.qualify_path(index.sparkSession, files.join(path, "shards"))

    def read_partition(batches: Batches) -> Iterator[Sequence]:
        file_system, root = _resolve_filesystem(shards_uri)
        for entries in split_batches_by_rows(batches, READ_BATCH_RECORDS):
            sequences = _fetch_token_ids(file_system, root, entries.to_pylist())
            offsets = counts_to_offsets([len(ids) for ids in sequences])
            ids = np.concatenate(sequences).astype("<i4")
            ids_col = (
                from_byte_buffer(ids.view(np.uint8), offsets * ids.itemsize)
                if packed
                else to_list_array(ids, offsets)
            )
            yield entries["doc_id"], entries["start"], ids_col

    return map_partitions(
        index,
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _fetch_token_ids(
    file_system: FileSystem, root: str, entries: list[dict]
) -> list[np.ndarray]:
    """Fetch the token ids for the given index entries. Each shard is opened once and read in offset order."""
    ids_by_doc = {}
    sorted_entries = sorted(
        entries, key=lambda entry: (entry["shard"], entry["offset"])
    )
    for shard_name, shard_entries in groupby(
        sorted_entries, lambda entry: entry["shard"]
    ):
        with file_system.open_input_file(f"{root}/{shard_name}") as shard:
            for entry in shard_entries:
                doc_id, ids_by_doc[entry["doc_id"]] = decode_record(
                    shard.read_at(entry["n_bytes"], entry["offset"])
                )
                if doc_id != entry["doc_id"]:
                    raise CorruptRecordError(
                        f"{shard_name} holds document {doc_id} where {entry['doc_id']} is indexed."
                    )
    return [ids_by_doc[entry["doc_id"]] for entry in entries]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which unlike a standard URI is not percent-encoded."""
    return FileSystem.from_uri(quote(uri, safe="/:@"))
