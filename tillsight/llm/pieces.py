"""SentencePiece encoding with N-best segmentations per document, and decoding.

A segmentation's score is the sum of its pieces' scores in the model. For a unigram model, the best one is
the model's standard encoding. A BPE model's scores are negated merge ranks, so its best path favours fewer and
earlier-merged pieces and may differ from greedy merging. Texts are not normalised, apart from the standard leading
space, so every segmentation decodes to exactly the original text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    reverse,
    size,
    when,
)

from tillsight.llm.arrays import counts_to_offsets, offsets_to_group_ids
from tillsight.llm.batches import (
    Batches,
    from_byte_buffer,
    split_batches_by_rows,
    to_list_array,
    map_partitions,
    to_byte_buffer,
    split_batches_by_bytes,
)
from tillsight.llm.frames import select_texts
from tillsight.llm.lattice import Lattice, Vocabulary
from tillsight.llm.words import WordCache

MAX_CACHED_WORDS = 120_000
LATTICE_BATCH_WORDS = 2048
DECODE_BATCH_ROWS = 512
ALTERNATIVES_TYPE = "array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>"


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Return the top ``n_best`` segmentations of each row as ``(doc_id, ids, score, alternatives, round_trip)``.

    Alternatives differ from the best segmentation in only a few words, so each is stored as a score and edits; see
    ``alternative_ids``. A text with fewer possible segmentations returns fewer. On ties, the path whose last
    differing piece is longer ranks first. ``round_trip`` is true if ``ids`` decode to the text. Null and empty
    texts have no ids and a score of 0.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for.")

    def encode_partition(batches: Batches) -> Iterator[Sequence]:
        cache = WordCache(partial(_best_paths, vocabulary), MAX_CACHED_WORDS)
        for batch in split_batches_by_bytes(batches):
            yield batch["doc_id"], *_segment_texts(
                batch["text"], vocabulary, cache, n_best - 1
            )

    prefixed_text = when(col("text") == "", "").otherwise(
        concat(lit(" "), make_valid_utf8("text"))
    )
    schema = f"doc_id long, ids array<int>, score double, alternatives {ALTERNATIVES_TYPE}, round_trip boolean"
    return map_partitions(
        select_texts(docs).withColumn("text", prefixed_text), encode_partition, schema
    )


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """Reconstruct the ids of one of a row's ``alternatives``. Each edit replaces the best ``ids`` in ``[start, end)``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        before = F.slice(acc, 1, edit["start"])
        after = F.slice(acc, edit["end"] + 1, size(acc))
        return concat(before, edit["ids"], after)

    return aggregate(reverse(alternative["edits"]), ids, apply_edit)


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``.

    Null and control ids produce no output, and invalid UTF-8 bytes decode to U+FFFD. An out-of-vocabulary
    id raises an error.
    """
    surfaces = vocabulary.surfaces
    decoded = map_partitions(
        df.select(col("doc_id").cast("long"), "ids"),
        lambda batches: (
            (batch["doc_id"], _ids_to_bytes(batch["ids"], surfaces))
            for batch in split_batches_by_rows(batches, DECODE_BATCH_ROWS)
        ),
        "doc_id long, bytes binary",
    )
    prefixed_text = make_valid_utf8(col("bytes").cast("string"))
    return decoded.select(
        "doc_id", regexp_replace(prefixed_text, "^ ", "").alias("text")
    )


def _ids_to_bytes(ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes."""
    data, offsets = to_byte_buffer(surfaces.take(ids.flatten()))
    return from_byte_buffer(
        data,
        offsets[counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )


def _best_paths(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return the ``ids`` and ``score`` of each word's best path, and its margin (``lead``) over the second best."""
    chunks = []
    for start in range(0, len(words) + 1, LATTICE_BATCH_WORDS):
        ids, offsets, score, margin = Lattice(
            vocabulary, words[start : start + LATTICE_BATCH_WORDS]
        ).best_paths()
        fields = {
            "ids": to_list_array(ids.astype(np.int32), offsets),
            "score": score,
            "lead": margin,
        }
        chunks.append(pa.record_batch(fields).to_struct_array())
    return pa.concat_arrays(chunks)


def _segment_texts(
    texts: pa.Array, vocabulary: Vocabulary, cache: WordCache, n_alternatives: int
) -> Sequence:
    """Segment documents word by word, since no piece spans two words.

    A document's best path concatenates its words' best paths. The next ``n_alternatives`` paths can differ from it
    only in the ``n_alternatives`` words with the smallest margin over their second-best path, so only those are searched.
    """
    data, offsets = to_byte_buffer(texts)
    bounds = vocabulary.word_bounds(data, offsets)
    words = from_byte_buffer(data, bounds)
    doc_offsets = np.searchsorted(bounds, offsets)
    word_ids, word_scores, margins = cache.look_up(words).flatten()
    id_offsets, margins = word_ids.offsets.to_numpy(), margins.to_numpy()
    ids = to_list_array(word_ids.flatten(), id_offsets[doc_offsets])
    scores = np.bincount(
        offsets_to_group_ids(doc_offsets), word_scores.to_numpy(), len(texts)
    )

    candidates = [
        start + _smallest_k_indices(margins[start:stop], n_alternatives)
        for start, stop in pairwise(doc_offsets)
    ]
    lattice = Lattice(vocabulary, words.take(np.concatenate(candidates)))
    word_starts = lattice.offsets.tolist()
    alternatives = []
    for indices, lattice_start, doc_start, score in zip(
        candidates, counts_to_offsets(list(map(len, candidates))), doc_offsets, scores
    ):
        spans = (
            np.column_stack([id_offsets[indices], id_offsets[indices + 1]])
            - id_offsets[doc_start]
        )
        paths = islice(
            lattice.ranked_paths(lattice_start, lattice_start + len(indices)),
            n_alternatives + 1,
        )
        (_, best_path), *other_paths = [
            (penalty, _group_pieces_by_word(steps, word_starts))
            for penalty, steps in paths
        ]
        alternatives.append(
            [
                (score - penalty, _diff_segmentations(spans.tolist(), best_path, path))
                for penalty, path in other_paths
            ]
        )
    return (
        ids,
        scores,
        alternatives,
        pc.equal(_ids_to_bytes(ids, vocabulary.surfaces), texts),
    )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])


def _group_pieces_by_word(
    steps: list[tuple[int, int]], word_starts: list[int]
) -> list[list[int]]:
    return [
        [piece for _, piece in word]
        for _, word in groupby(steps, lambda step: bisect_right(word_starts, step[0]))
    ]


def _diff_segmentations(
    spans: list[list[int]], best: list[list[int]], alternative: list[list[int]]
) -> list[tuple]:
    return [
        (*span, ids)
        for span, best_ids, ids in zip(spans, best, alternative, strict=True)
        if ids != best_ids
    ]
