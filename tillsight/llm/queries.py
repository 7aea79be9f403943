"""Queries that run each operator on the source tables with production settings and return per-row summaries."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from tillsight.llm import passages, pii, records, reputation, toxicity
from tillsight.llm.decontamination import flag_contamination
from tillsight.llm.encoding import TextEncoder
from tillsight.llm.frames import total_span_length
from tillsight.llm.jaccard import near_duplicates
from tillsight.llm.lattice import Vocabulary
from tillsight.llm.pieces import encode_pieces
from tillsight.llm.pii_patterns import PII_KINDS
from tillsight.llm.pii_training import train_tagger
from tillsight.llm.quality import judge_quality
from tillsight.llm.repeats import remove_repeats
from tillsight.llm.reputation import UrlRule
from tillsight.sources import files
from tillsight.sources.scratch import make_unique_path

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
N_FOLDS = 5
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(files.join(source, f"{name}.parquet"))


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def quality_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = judge_quality(read_table(spark, source, "documents"))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "overall_distance"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, with a hash of the matched items."""
    report = flag_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", sort_array(col("items").cast("array<string>"))), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page based on the URL rules or its host's rate of low-quality pages."""
    pages = read_table(spark, source, "pages")
    return reputation.filter_urls(pages, reputation.label_pages(pages), URL_RULES)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return near_duplicates(read_table(spark, source, "documents"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity, holding out one of five folds from training and threshold tuning."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    train_labels = read_table(spark, source, "labels").filter(~held_out)
    flags = toxicity.flag_toxicity(read_table(spark, source, "documents"), train_labels)
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flags.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of duplicated bytes in each document, with a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, source, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_records(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's position and checksum.

    If ``output`` is not set, the records go to a temporary directory that is deleted when the application exits.
    """
    if output is None:
        files.make_temporary_folder(spark, output := make_unique_path(spark, "records"))
    encoder = TextEncoder(tokenizer_file(WORD_TOKENIZER, tokenizers), word_by_word=True)
    records.write_records(
        read_table(spark, source, "documents"), output, encoder, END_OF_DOCUMENT
    )
    loaded = records.read_records(
        records.order_index(records.read_index(spark, output)), output, packed=True
    )
    return loaded.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return near-duplicate passages across documents, with a hash of each text after removing later occurrences."""
    docs = read_table(spark, source, "documents")
    return passages.remove_passages(docs, passages.find_passages(docs)).select(
        "doc_id",
        "n_words",
        (size("duplicated") > 0).alias("has_duplicate"),
        total_span_length("duplicated").alias("n_duplicate_words"),
        size("duplicated").cast("long").alias("n_spans"),
        _format_spans(col("duplicated"), "start", "end").alias("spans"),
        total_span_length("removed").alias("n_removed"),
        "source_ids",
        sha2("text", 256).alias("kept_sha256"),
    )


def piece_segmentations(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the four best SentencePiece segmentations of each document."""
    return encode_pieces(
        read_table(spark, source, "documents"),
        Vocabulary(tokenizer_file(PIECE_MODEL, tokenizers)),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and a hash of each document's PII pattern matches, plus all spans including the tagger's."""
    docs = read_table(spark, source, "documents")
    matches = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(docs, train_tagger(docs)).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        sha2(_format_spans(matches, "kind", "start", "end"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
    )
