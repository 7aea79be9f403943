"""Exact substring deduplication using longest previous factors in a partitioned suffix array.

Identical windows share an anchor (see ``suffix_arrays``), so the corpus suffix array can be partitioned into
independent buckets, one per anchor. Only segments whose anchor occurs more than once are shuffled.

A skewed anchor is salted across several buckets. Windows with no earlier match in their own bucket are
retried in another pass with longer, more selective anchors, until no anchor is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from tillsight.llm.arrays import (
    coverage_depth,
    group_start_mask,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
)
from tillsight.llm.batches import (
    from_byte_buffer,
    map_groups,
    map_text_batches,
    columns_to_numpy,
    to_byte_buffer,
)
from tillsight.llm.frames import (
    merge_spans,
    deduplicate_by_id,
    collect_spans,
    stored,
    select_texts,
)
from tillsight.llm.suffix_arrays import (
    Factors,
    split_into_segments,
    longest_previous_factors,
)
from tillsight.operators.joins import union_all

WINDOWS_PER_CHUNK = 1 << 16
HASH_BATCH_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_segments: int = 1024,
) -> DataFrame:
    """Remove duplicate ``spans`` from each text's UTF-8 bytes and return ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs earlier, ordered by ``doc_id`` and
    then position. If ``keep_first`` is false, the first occurrence is removed too. Occurrences are compared byte
    by byte and may overlap or share a document, but never cross document boundaries. Nothing is removed from
    null or short texts. ``kept`` is binary because a span may end inside a multi-byte character.
    """
    texts = select_texts(deduplicate_by_id(docs)).select(
        "doc_id", col("text").cast("binary").alias("bytes")
    )
    raw_spans = _repeated_spans(
        _chunk_texts(texts, min_bytes), min_bytes, keep_first, bucket_segments
    )
    spans = (
        merge_spans(raw_spans, "doc_id")
        .groupBy("doc_id")
        .agg(collect_spans().alias("spans"))
    )
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    n_bytes = length("bytes").cast("long").alias("n_bytes")
    return with_spans.select(
        "doc_id",
        n_bytes,
        "spans",
        _remove_byte_spans(col("bytes"), col("spans")).alias("kept"),
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")


def _chunk_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into ``(doc_id, start, bytes)`` chunks of bounded length. Each window is in exactly one chunk."""
    last_start = length("bytes") - window
    exploded = texts.filter(last_start >= 0).withColumn(
        "start", explode(sequence(lit(0), last_start, lit(WINDOWS_PER_CHUNK)))
    )
    return exploded.withColumn(
        "bytes", substring("bytes", col("start") + 1, WINDOWS_PER_CHUNK + window - 1)
    )


def _repeated_spans(
    chunks: DataFrame, window: int, keep_first: bool, bucket_segments: int
) -> DataFrame:
    """Return possibly overlapping ``(doc_id, start, end)`` spans that cover the duplicate substrings in the chunks."""
    match_fn = partial(_match_buckets, window=window, keep_first=keep_first)
    span_dfs = []
    for seed, anchor_bytes in enumerate(
        chain([window // 3 + 1, window - window // 6], repeat(window))
    ):
        segments = _shared_segments(chunks, window, anchor_bytes, seed, bucket_segments)
        result = stored(
            map_groups(
                segments,
                ["bucket"],
                match_fn,
                "doc_id long, start int, end int, bytes binary",
            )
        )
        span_dfs.append(result.filter(col("bytes").isNull()))
        chunks = result.filter(col("bytes").isNotNull()).drop("end")
        if chunks.count() == 0:
            break
    return union_all(span_dfs)


def _shared_segments(
    chunks: DataFrame, window: int, anchor_bytes: int, seed: int, bucket_segments: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their ``bucket`` and bytes."""

    def segment_batch(batch: pa.RecordBatch) -> Sequence:
        chunk_idx, *segments = split_into_segments(
            *to_byte_buffer(batch["bytes"]), window, anchor_bytes, seed
        )
        return (
            *(
                column[chunk_idx]
                for column in columns_to_numpy(batch, "doc_id", "start")
            ),
            *segments,
        )

    schema = "doc_id long, start int, offset int, length int, lead int, anchor long"
    positions = map_text_batches(
        chunks, segment_batch, schema, "bytes", HASH_BATCH_BYTES
    )
    shared_anchors = stored(
        positions.groupBy("anchor").count().filter(col("count") > 1)
    )
    n_buckets = ceil(col("count") / bucket_segments)
    bucket = xxhash64(
        "anchor", pmod(xxhash64("doc_id", "start", "offset", lit(seed)), n_buckets)
    )
    segment = struct(
        "offset",
        "length",
        "lead",
        bucket.alias("bucket"),
        (n_buckets > 1).alias("crowded"),
    )
    by_chunk = positions.join(shared_anchors, "anchor").groupBy("doc_id", "start")
    candidates = stored(by_chunk.agg(collect_list(segment).alias("segments")))
    segments = chunks.join(candidates, ["doc_id", "start"]).select(
        "doc_id", "start", "bytes", inline("segments")
    )
    segment_bytes = substring("bytes", col("offset") + 1, col("length"))
    start = (col("start") + col("offset")).alias("start")
    return segments.select(
        "doc_id", start, segment_bytes.alias("bytes"), "lead", "bucket", "crowded"
    )


def _match_buckets(batch: pa.RecordBatch, window: int, keep_first: bool) -> Sequence:
    """Return each segment's duplicate span (null bytes) and the spans that need another pass (with their bytes)."""
    data, offsets = to_byte_buffer(batch["bytes"])
    doc_id, start, lead, bucket, is_skewed = columns_to_numpy(
        batch, "doc_id", "start", "lead", "bucket", "crowded"
    )
    corpus_rank = np.argsort(np.lexsort((start, doc_id)))
    factors = longest_previous_factors(
        data, offsets, lead, np.cumsum(group_start_mask(bucket)), corpus_rank, window
    )
    repeated = _spans_from_factors(factors, offsets, keep_first)
    unresolved = _unresolved_spans(factors, offsets, is_skewed, window)
    lengths = unresolved[1] - unresolved[0]
    unresolved_bytes = from_byte_buffer(
        data[concat_ranges(unresolved[0], lengths)], counts_to_offsets(lengths)
    )
    span_starts, span_ends = np.concatenate([repeated, unresolved], axis=1)
    segment_idx = np.searchsorted(offsets, span_starts, "right") - 1
    shift = start[segment_idx] - offsets[segment_idx]
    bytes_col = pa.concat_arrays(
        [pa.nulls(len(repeated[0]), unresolved_bytes.type), unresolved_bytes]
    )
    return doc_id[segment_idx], span_starts + shift, span_ends + shift, bytes_col


def _spans_from_factors(
    factors: Factors, offsets: np.ndarray, keep_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each segment's factors into one span. They all contain its anchor, so their union is contiguous."""
    factor_starts = (
        factors.position
        if keep_first
        else np.concatenate([factors.position, factors.source])
    )
    segment_idx = np.searchsorted(offsets, factor_starts, "right") - 1
    span_starts = offsets[1:].copy()
    span_ends = offsets[:-1].copy()
    np.minimum.at(span_starts, segment_idx, factor_starts)
    np.maximum.at(
        span_ends,
        segment_idx,
        factor_starts + np.resize(factors.length, len(factor_starts)),
    )
    return span_starts[span_starts < span_ends], span_ends[span_starts < span_ends]


def _unresolved_spans(
    factors: Factors, offsets: np.ndarray, is_skewed: np.ndarray, window: int
) -> Sequence[np.ndarray]:
    """Return spans of consecutive windows that have no earlier match in this bucket but may have one in another."""
    if not is_skewed.any():
        return offsets[:0], offsets[:0]
    skewed_mask = (
        coverage_depth(
            offsets[:-1][is_skewed], offsets[1:][is_skewed] - window + 1, offsets[-1]
        )
        > 0
    )
    matched_mask = (
        coverage_depth(
            factors.position,
            factors.position + factors.length - window + 1,
            offsets[-1],
        )
        > 0
    )
    run_starts, run_ends = find_true_runs(skewed_mask & ~matched_mask)
    return run_starts, run_ends + window - 1
