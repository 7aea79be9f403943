"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the previous stage's output, and the source directory. All stages except the
last preserve the input schema, including extra columns. The filtering stages deduplicate on ``doc_id`` and
drop rows where it is null. Empty input passes through all stages and produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillsight.llm.decontamination import flag_contamination
from tillsight.llm.frames import broadcast_if_small, deduplicate_by_id, stored
from tillsight.llm.jaccard import near_duplicates
from tillsight.llm.lattice import Vocabulary
from tillsight.llm.pieces import encode_pieces
from tillsight.llm.pii import redact
from tillsight.llm.pii_training import train_tagger
from tillsight.llm.quality import judge_quality
from tillsight.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from tillsight.sources.scratch import materialize_and_clean_up


def _drop_rejected(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], is_rejected: Column
) -> DataFrame:
    """Drop the documents an operator rejects and clean up its intermediate tables, which can be large."""
    docs = deduplicate_by_id(docs)
    rejected_ids = materialize_and_clean_up(
        docs.sparkSession, lambda: operator(docs).filter(is_rejected).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(rejected_ids),
        docs["doc_id"] == rejected_ids["doc_id"],
        "left_anti",
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive, or outliers for their language and source."""
    return _drop_rejected(docs, judge_quality, ~col("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group. Documents with no words are ungrouped and kept."""
    return _drop_rejected(
        docs,
        partial(near_duplicates, count_links=False),
        col("doc_id") != col("component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir`` by 5% or more. Documents with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _drop_rejected(
        docs,
        partial(flag_contamination, benchmark=benchmark, slop=0),
        col("contaminated"),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact(docs, train_tagger(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the n-best SentencePiece segmentations for each row. Null text produces no token IDs."""
    return encode_pieces(docs, Vocabulary(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
