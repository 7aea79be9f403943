"""Near-duplicate passage detection across and within documents, using MinHash compact windows.

Under one hash function, the many overlapping passages of a text have only a few min-hashes, each shared by
a *compact window* of consecutive passages. Two windows collide if they have the same signature. Where the colliding
windows of enough hash functions overlap, their passages are compared against all windows with that signature.

Windows with identical shingles are matched to their first occurrence, which represents them in the search. The
distinct windows of a frequent signature are split into blocks, and each pair of blocks forms a tile of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.llm.arrays import (
    GOLDEN,
    coverage_depth,
    group_start_mask,
    mix64,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    to_rank_keys,
)
from tillsight.llm.batches import (
    from_byte_buffer,
    map_groups,
    map_text_batches,
    columns_to_numpy,
    to_byte_buffer,
)
from tillsight.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    has_nearby_duplicate,
    sliding_window_starts,
    window_centres,
)
from tillsight.llm.frames import (
    freeing_shuffles,
    merge_spans,
    deduplicate_by_id,
    collect_spans,
    stored,
    select_texts,
)
from tillsight.llm.passage_search import find_similar_spans
from tillsight.llm.words import shingle_hashes, split_words
from tillsight.session import shuffle_partitions
from tillsight.sources.scratch import materialize_and_clean_up

TOKEN_BYTES = 4
BLOCK_WINDOWS = 4096
# Each search has a high fixed overhead, so batch this many windows per call.
BATCH_WINDOWS = 8192
# Signatures are counted in buckets. These set the text bytes per bucket and the minimum buckets per task.
BUCKET_TEXT_BYTES = 16 << 20
BUCKETS_PER_TASK = 8
MATCH_COLUMNS = (
    "doc_id long, start int, end int, source_id long, source_start int, source_end int"
)
SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_passages(
    docs: DataFrame,
    passage_words: int = 50,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_hashes: int = 8,
    min_collisions: int = 3,
) -> DataFrame:
    """Return verified matches ``(doc_id, start, end, source_id, source_start, source_end)`` as word offsets.

    A passage is ``passage_words`` consecutive words. Two passages are near duplicates if their ASCII-lowercased
    shingle sets have a Jaccard similarity of at least ``threshold``. A match is a span covered by
    such passages, from their first to their last shared shingle; matches may overlap.
    The source of a passage is in an earlier document, or earlier in the same document without overlapping it.
    Not every pair is returned, but enough to cover all that collide under ``min_collisions`` hash functions. With
    the defaults, a pair exactly at the threshold does so with probability 0.998. Null texts and texts shorter than
    a passage have no matches.
    """
    if not 0 < shingle_words < passage_words:
        raise ValueError("A passage must be longer than a shingle.")
    texts = select_texts(deduplicate_by_id(docs))
    width = passage_words - shingle_words + 1
    gap = passage_words

    def collapse_duplicates() -> DataFrame:
        windows = _with_first_occurrence(
            _colliding_windows(texts, shingle_words, width, gap, n_hashes)
        )
        collapse_batch = partial(
            _collapse_exact_duplicates,
            width=width,
            gap=gap,
            min_collisions=min_collisions,
        )
        schema = f"{MATCH_COLUMNS}, signature long, is_copy boolean"
        return map_groups(windows, ["doc_id"], collapse_batch, schema, BATCH_WINDOWS)

    def search_tiles(batch: pa.RecordBatch) -> Sequence:
        sort_keys = "signature", "tile", "doc_id", "start"
        batch = batch.sort_by([(name, "ascending") for name in sort_keys])
        signature, tile, doc_id, start = columns_to_numpy(batch, *sort_keys)
        (data, offsets), (unique_ids, doc_index) = to_byte_buffer(
            batch["tokens"]
        ), np.unique(doc_id, return_inverse=True)
        windows = (
            data.view("<u4"),
            offsets // TOKEN_BYTES,
            np.cumsum(group_start_mask(signature, tile)),
            doc_index << 32 | start,
        )
        doc_index, bounds = np.divmod(
            find_similar_spans(*windows, width, gap, threshold), 1 << 32
        )
        return (
            unique_ids[doc_index[0]],
            bounds[0],
            bounds[1],
            unique_ids[doc_index[2]],
            bounds[2],
            bounds[3],
        )

    with freeing_shuffles(docs.sparkSession):
        collapsed = materialize_and_clean_up(docs.sparkSession, collapse_duplicates)
    tiles = _assign_tiles(collapsed.filter("NOT is_copy"), texts, shingle_words)
    near_matches = map_groups(
        tiles, ["signature", "tile"], search_tiles, MATCH_COLUMNS, BATCH_WINDOWS
    )
    matches = (
        collapsed.filter("is_copy").select(*near_matches.columns).union(near_matches)
    )
    return matches.withColumns(
        {name: col(name) + shingle_words - 1 for name in ("end", "source_end")}
    )


def _colliding_windows(
    texts: DataFrame, shingle_words: int, width: int, gap: int, n_hashes: int
) -> DataFrame:
    """Return the colliding windows of all hash functions, each covering ``n_passages`` starting at ``first``.

    ``content`` is a hash of the window's shingles. Periodic text repeats the same window once per period, and one
    row represents all ``n_periods`` repeats. ``echoes`` is true if one of the window's shingles recurs nearby.
    """
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    bases = GOLDEN, np.uint64(pow(int(GOLDEN), -1, 1 << 64))

    def build_all_windows(tokens: np.ndarray, offsets: np.ndarray) -> CompactWindows:
        windows_per_hash = [
            build_compact_windows(tokens * multiplier, offsets, width)
            for multiplier in multipliers
        ]
        return CompactWindows(
            *(np.concatenate(column) for column in zip(*windows_per_hash))
        )

    def compute_signatures(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = shingle_hashes(split_words(batch["text"]), shingle_words)
        starts = sliding_window_starts(offsets, width)
        hashed_tokens = (tokens * multiplier for multiplier in multipliers)
        min_hashes = [
            hashes[window_centres(to_rank_keys(hashes), starts, width)]
            for hashes in hashed_tokens
        ]
        return np.concatenate(min_hashes)

    def extract_windows(batch: pa.RecordBatch) -> Sequence:
        tokens, offsets = shingle_hashes(split_words(batch["text"]), shingle_words)
        doc_index, signature, left, centre, right = build_all_windows(tokens, offsets)
        first = np.maximum(left, centre - width + 1)
        last = np.minimum(centre, right - width)
        low = offsets[doc_index] + first
        high = offsets[doc_index] + last + width
        powers, inverse_powers = (
            np.cumprod(np.full(len(tokens), base)) for base in bases
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(tokens * powers))
        content_hash = (
            (prefix_sums[high] - prefix_sums[low]) * inverse_powers[low]
        ).view(np.int64) ^ signature
        run_starts = np.flatnonzero(group_start_mask(content_hash, doc_index))
        n_passages = (last - first + 1)[run_starts]
        n_periods = np.diff(run_starts, append=len(doc_index))
        n_recurring = counts_to_offsets(
            has_nearby_duplicate(tokens, offsets, gap + width)
        )
        has_repeats = n_recurring[high[run_starts]] > n_recurring[low[run_starts]]
        doc_id = batch["doc_id"].to_numpy()[doc_index[run_starts]]
        return (
            signature[run_starts],
            content_hash[run_starts],
            doc_id,
            first[run_starts],
            n_passages,
            n_periods,
            has_repeats,
        )

    shared_signatures = stored(_repeated_signatures(texts, compute_signatures))
    schema = "signature long, content long, doc_id long, first int, n_passages int, n_periods int, echoes boolean"
    return stored(
        map_text_batches(texts, extract_windows, schema).join(
            shared_signatures.hint("shuffle_hash"), "signature"
        )
    )


def _repeated_signatures(
    texts: DataFrame, compute_signatures: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return each ``signature`` that occurs more than once. Few do, so shuffle packed buffers instead of rows."""
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_buckets = max(
        n_bytes // BUCKET_TEXT_BYTES,
        BUCKETS_PER_TASK * shuffle_partitions(texts.sparkSession),
    )

    def bucket_signatures(batch: pa.RecordBatch) -> Sequence:
        # Min-hashes are small, so bucket by their low bytes. Two copies are enough to detect a duplicate.
        values = np.sort(compute_signatures(batch).byteswap())
        values = np.delete(values, np.flatnonzero(values[2:] == values[:-2]))
        bucket = ((values >> 32) * n_buckets >> 32).view(np.int64)
        bucket_starts = np.flatnonzero(group_start_mask(bucket))
        return bucket[bucket_starts], from_byte_buffer(
            values.view(np.uint8),
            np.append(bucket_starts, len(values)) * values.itemsize,
        )

    def find_duplicates(batch: pa.RecordBatch) -> Sequence:
        values = np.sort(to_byte_buffer(batch["values"])[0].view(np.uint64))
        duplicates = values[~group_start_mask(values)]
        return [duplicates[group_start_mask(duplicates)].byteswap().view(np.int64)]

    bucketed = map_text_batches(texts, bucket_signatures, "bucket long, values binary")
    return map_groups(
        bucketed, ["bucket"], find_duplicates, "signature long", batch_rows=1
    )


def _with_first_occurrence(windows: DataFrame) -> DataFrame:
    """Add the first occurrence of each window's content as its source, along with the ``answers`` flag.

    Where shingles recur nearby, a passage can be similar to one that it overlaps. That is not a match, but a later
    copy is, so ``answers`` flags the last occurrence of such content to keep it in the search along with the first.
    """
    occurrence = struct("doc_id", "first")
    aggregates = (
        F.min(occurrence).alias("source"),
        F.max(occurrence).alias("latest"),
        F.max("echoes").alias("echoed"),
    )
    duplicates = (
        windows.groupBy("content").count().filter("count > 1").select("content")
    )
    content_stats = stored(
        windows.join(stored(duplicates).hint("shuffle_hash"), "content")
        .groupBy("content")
        .agg(*aggregates)
    )
    return windows.join(content_stats.hint("shuffle_hash"), "content", "left").select(
        *windows.drop("content", "echoes").columns,
        coalesce("source.doc_id", "doc_id").alias("source_id"),
        coalesce("source.first", "first").alias("source_first"),
        coalesce(col("echoed") & (col("latest") == occurrence), "echoes").alias(
            "answers"
        ),
    )


def _collapse_exact_duplicates(
    batch: pa.RecordBatch, width: int, gap: int, min_collisions: int
) -> Sequence:
    """Combine each document's intervals. Return its exact matches and the windows left to search, as shingle offsets."""
    signature, doc_id, first, period = columns_to_numpy(
        batch, "signature", "doc_id", "first", "n_passages"
    )
    n_periods, source_id, source_first, keep_in_search = columns_to_numpy(
        batch, "n_periods", "source_id", "source_first", "answers"
    )
    # Periods that are too close to the first occurrence do not count as copies of it.
    min_offset = np.where(
        source_id == doc_id, source_first.astype(np.int64) + gap - first, 0
    )
    copy_start = first + (-(-min_offset // period)).clip(0, n_periods) * period
    stop = first + n_periods * period
    is_copy = copy_start < stop
    exact_matches = (
        doc_id,
        copy_start,
        stop + width - 1,
        source_id,
        source_first,
        source_first + period + width - 1,
    )
    exact_matches = _merge_aligned_matches(np.array(exact_matches)[:, is_copy])

    is_doc_start = group_start_mask(doc_id)
    doc_offsets = counts_to_offsets(
        np.maximum.reduceat(stop, np.flatnonzero(is_doc_start))
    )
    base = doc_offsets[np.cumsum(is_doc_start) - 1]
    size = doc_offsets[-1]
    low, high = base + first, base + stop
    is_original = coverage_depth((base + copy_start)[is_copy], high[is_copy], size) == 0
    is_retained = (
        coverage_depth((high - period)[keep_in_search], high[keep_in_search], size) > 0
    )
    candidates = np.flatnonzero(
        (coverage_depth(low, high, size) >= min_collisions)
        & (is_original | is_retained)
    )

    row = offsets_to_group_ids(counts_to_offsets(n_periods))
    low = low[row] + concat_ranges(np.zeros_like(n_periods), n_periods) * period[row]
    low, high = np.searchsorted(candidates, low), np.searchsorted(
        candidates, low + period[row]
    )
    row, low, high = row[low < high], low[low < high], high[low < high]
    span = (
        doc_id[row],
        candidates[low] - base[row],
        candidates[high - 1] - base[row] + width,
    )
    columns = np.hstack(
        [
            [*exact_matches, np.zeros_like(exact_matches[0])],
            [*span, *span, signature[row]],
        ]
    )
    return *columns, np.arange(columns.shape[1]) < exact_matches.shape[1]


def _merge_aligned_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches of a document pair that have the same start and end shifts relative to the source."""
    doc_id, start, end, source_id, source_start, source_end = matches
    sort_keys = np.array(
        [start, source_end - end, source_start - start, source_id, doc_id]
    )
    order = np.lexsort(sort_keys)
    matches = matches[:, order]
    group_offset = np.cumsum(group_start_mask(*sort_keys[1:, order])) << 32
    max_end = np.maximum.accumulate(group_offset + matches[2])
    run_starts = np.flatnonzero(group_offset + matches[1] > np.append(0, max_end)[:-1])
    merged = matches[:, run_starts]
    merged[2::3] = np.maximum.reduceat(matches[2::3], run_starts, axis=1)
    return merged


def _deduplicate_searches(windows: DataFrame) -> DataFrame:
    """Return one ``signature`` per distinct set of two or more windows, with the window ``count``.

    Repetitive text has so few shingles that several hash functions split it into identical windows. A search
    depends only on the windows, so it would find the same matches for each of those hash functions.
    """
    members_hash = bit_xor(xxhash64("doc_id", "start", "end")).alias("members")
    window_sets = (
        windows.groupBy("signature")
        .agg(count("*").alias("count"), members_hash)
        .filter("count > 1")
    )
    return window_sets.groupBy("count", "members").agg(
        F.min("signature").alias("signature")
    )


def _assign_tiles(
    windows: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Attach ``tokens`` to the windows and replicate them so that any two with the same signature share a ``tile``."""

    def extract_tokens(batch: pa.RecordBatch) -> Sequence:
        tokens, offsets = shingle_hashes(split_words(batch["text"]), shingle_words)
        doc_index = offsets_to_group_ids(
            counts_to_offsets(batch["windows"].value_lengths().to_numpy())
        )
        start, end, signature, n_blocks = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        window_tokens = tokens.astype("<u4")[
            concat_ranges(offsets[doc_index] + start, end - start)
        ]
        packed = from_byte_buffer(
            window_tokens.view(np.uint8), counts_to_offsets(end - start) * TOKEN_BYTES
        )
        return signature, n_blocks, batch["doc_id"].to_numpy()[doc_index], start, packed

    n_blocks = greatest(ceil(col("count") / BLOCK_WINDOWS), lit(2)).alias("n_blocks")
    block_counts = stored(
        _deduplicate_searches(windows).select("signature", n_blocks)
    ).hint("shuffle_hash")
    window_list = collect_list(struct("start", "end", "signature", "n_blocks")).alias(
        "windows"
    )
    doc_windows = texts.join(
        windows.join(block_counts, "signature").groupBy("doc_id").agg(window_list),
        "doc_id",
    )
    packed = stored(
        map_text_batches(
            doc_windows,
            extract_tokens,
            "signature long, n_blocks long, doc_id long, start int, tokens binary",
        )
    )
    block_exprs = (
        "pmod(xxhash64(doc_id, start), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    replicated = packed.selectExpr("*", *block_exprs).filter("block != other")
    tile_expr = "least(block, other) * n_blocks + greatest(block, other) AS tile"
    return replicated.selectExpr("signature", tile_expr, "doc_id", "start", "tokens")


def remove_passages(
    docs: DataFrame, matches: DataFrame, min_words: int = 50
) -> DataFrame:
    """Remove later occurrences of duplicated passages, given the ``matches`` from ``find_passages``.

    For each document, returns ``n_words``, the word spans ``duplicated`` anywhere else, the spans
    ``removed`` because an earlier document contains them, the ``source_ids`` that they matched, and the
    remaining ``text``. Spans shorter than ``min_words`` are ignored. A null text becomes an empty string.
    """
    matches = stored(matches)
    both_sides = "stack(2, doc_id, start, end, source_id, source_start, source_end) AS (doc_id, start, end)"
    to_remove = matches.select("doc_id", "start", "end", lit(True).alias("goes"))
    # All copies of a passage reference the same source span, so deduplicate the spans first to avoid skew.
    merged = merge_spans(
        matches.selectExpr(both_sides, "false AS goes")
        .distinct()
        .unionByName(to_remove),
        "doc_id",
        "goes",
    )
    long_spans = merged.filter(col("end") - col("start") >= min_words).groupBy("doc_id")
    spans = long_spans.agg(
        collect_spans(~col("goes")).alias("duplicated"),
        collect_spans(col("goes")).alias("removed"),
    )
    sources = matches.groupBy("doc_id").agg(
        sort_array(collect_set("source_id")).alias("source_ids")
    )
    annotated = select_texts(deduplicate_by_id(docs)).join(
        spans.join(sources, "doc_id", "left"), "doc_id", "left"
    )
    annotated = annotated.withColumn(
        "source_ids", when(F.size("removed") > 0, col("source_ids"))
    )
    filled = annotated.withColumns(
        {
            name: coalesce(name, array())
            for name in ("duplicated", "removed", "source_ids")
        }
    )
    schema = f"doc_id long, n_words long, duplicated {SPANS_TYPE}, removed {SPANS_TYPE}, source_ids array<long>, text string"
    return map_text_batches(filled, _remove_word_spans, schema)


def _remove_word_spans(batch: pa.RecordBatch) -> Sequence:
    (data, offsets), words, spans = (
        to_byte_buffer(batch["text"]),
        split_words(batch["text"]),
        batch["removed"].flatten(),
    )
    base = words.offsets[
        offsets_to_group_ids(
            counts_to_offsets(batch["removed"].value_lengths().to_numpy())
        )
    ]
    starts = words.starts[base + spans.field("start").to_numpy()]
    removed_indices = concat_ranges(
        starts, words.ends[base + spans.field("end").to_numpy() - 1] - starts
    )
    text = from_byte_buffer(
        np.delete(data, removed_indices),
        offsets - np.searchsorted(removed_indices, offsets),
    )
    return (
        batch["doc_id"],
        np.diff(words.offsets),
        batch["duplicated"],
        batch["removed"],
        batch["source_ids"],
        text,
    )
