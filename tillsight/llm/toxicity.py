"""Toxicity detection with a convolutional classifier fitted on labelled documents and per-language thresholds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
)

from tillsight.llm.batches import map_text_batches
from tillsight.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    select_texts,
)
from tillsight.llm.text_cnn import Architecture, TextCnn
from tillsight.llm.words import split_words, stem_hashes

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Stems let the model generalise to inflected forms that are missing from the labelled data.
STEM_BYTES = (4, 6)
ARCHITECTURE = Architecture(hashes_per_word=1 + len(STEM_BYTES))
DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
HASH_BATCH_ROWS = 256


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each word and its stems, and the word offsets of each text."""
    words = split_words(texts, SEPARATORS)
    hashes = np.column_stack(
        [words.hashes, *(stem_hashes(texts, words, size) for size in STEM_BYTES)]
    )
    return hashes.astype(np.uint32), words.offsets


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, ignoring nulls and resolving conflicting labels as toxic."""
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    return (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(toxic).dropna()
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_example_bytes: int = 50_000,
    architecture: Architecture = ARCHITECTURE,
    steps: int = 400,
    seed: int = 0,
) -> TextCnn:
    """Fit a classifier to the texts of documents that have ``labels`` of ``(doc_id, toxic)``.

    Samples at most ``max_examples`` documents by id hash, then drops those longer than ``max_example_bytes``.
    Together these limits bound memory use during training. With no labels, nothing scores as toxic.
    """
    texts = select_texts(deduplicate_by_id(docs))
    matched_labels = stored(
        _deduplicate_labels(labels).join(texts, "doc_id", "left_semi")
    )
    sampled_labels = bounded_sample(matched_labels, ["doc_id"], max_examples, seed)
    examples = texts.join(broadcast(sampled_labels), "doc_id").filter(
        octet_length("text") <= max_example_bytes
    )
    sample = examples.toArrow().sort_by("doc_id")
    hashed_batches = (
        _hash_words_and_stems(batch["text"])
        for batch in sample.to_batches(HASH_BATCH_ROWS)
        if len(batch)
    )
    hashes = [
        text
        for words, offsets in hashed_batches
        for text in np.split(words, offsets[1:-1])
    ]
    return TextCnn.train(
        hashes, sample["toxic"].to_numpy().astype(np.float64), architecture, steps, seed
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``(doc_id, lang, score)`` per row, scored from 0 to 1 on the full text only. Null text counts as empty."""

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            batch["doc_id"],
            batch["lang"],
            model.probabilities(*_hash_words_and_stems(batch["text"])),
        )

    return map_text_batches(
        select_texts(docs, "lang"),
        score_batch,
        "doc_id long, lang string, score double",
    )


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Return ``(lang, threshold)`` maximising F1 over all labelled scores. Ties go to the threshold nearest 0.5.

    Null is treated as a separate language. Languages with under ``min_per_class`` toxic or clean labels are omitted.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    counts = (
        scores.join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", score_bin, "toxic")
        .count()
    )
    candidates = counts.withColumn(
        "cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1)))
    )
    is_flagged = col("step") >= col("cut")
    is_toxic = col("toxic")
    conditions = {
        "hits": is_flagged & is_toxic,
        "flagged": is_flagged,
        "toxic": is_toxic,
        "clean": ~is_toxic,
    }
    totals = (
        F.sum(col("count") * condition.cast("int")).alias(name)
        for name, condition in conditions.items()
    )
    metrics = (
        candidates.groupBy("lang", "cut")
        .agg(*totals)
        .filter(least("toxic", "clean") >= max(min_per_class, 1))
    )
    f1 = 2 * col("hits") / (col("flagged") + col("toxic"))
    distance_to_default = F.abs(col("cut") - DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    ranked = metrics.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy("lang").orderBy(-f1, distance_to_default, "cut")
        ),
    )
    return ranked.filter(col("rank") == 1).select(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    )


def flag_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return ``(doc_id, lang, score, threshold, flagged)`` for every row. A model is trained unless one is given.

    ``threshold`` is calibrated on the labels of the row's language, and defaults to 0.5 if there are too few.
    """
    scores = stored(score_toxicity(docs, model or train_classifier(docs, labels)))
    thresholds = stored(
        calibrate_language_thresholds(scores, labels)
    ).withColumnRenamed("lang", "calibrated_for")
    joined = scores.join(
        broadcast_if_small(thresholds),
        col("lang").eqNullSafe(col("calibrated_for")),
        "left",
    )
    filled = joined.drop("calibrated_for").fillna(DEFAULT_THRESHOLD, ["threshold"])
    return filled.withColumn("flagged", col("score") >= col("threshold"))
