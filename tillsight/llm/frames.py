"""DataFrame transformations and column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    translate,
    when,
)

from tillsight.ml.layout import row_hash, sample_by_key
from tillsight.session import enable_skew_splitting
from tillsight.sources.scratch import materialize

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 500_000
# Spark regular expressions treat only the six ASCII whitespace characters as whitespace.
WORD_PATTERN = r"\S+"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each table's shuffle files as soon as the table is written.

    Word-level shuffles are larger than the corpus, and Spark would otherwise keep them until the next
    garbage collection.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table in the shared directory and clean up its shuffle files.

    Also enables skew splitting, so joins against the materialized table can split hot keys.
    """
    enable_skew_splitting(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Expects materialized, fixed-width rows."""
    return broadcast(df) if df.count() <= max_rows else df


def bounded_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample the ``size`` rows with the smallest key hashes, sorting only about twice that many.

    Expects a materialized DataFrame with a unique ``key``.
    """
    return (
        sample_by_key(df, key, 2 * size + 100, df.count(), seed)
        .orderBy(row_hash(key, seed), *key)
        .limit(size)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    Text is shuffled only if duplicate ids exist.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs
    row = struct("*")
    return (
        docs.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Extract all matches of a regex pattern, such as the words in a text."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.select(
        *keys,
        "start",
        "end",
        (max_end.isNull() | (col("start") > max_end)).alias("opens"),
    )
    span_start = F.max(when(col("opens"), col("start"))).over(window)
    return (
        flagged.select(*keys, span_start.alias("start"), "end")
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_spans(condition: Column | None = None) -> Column:
    """Collect rows into a sorted array of ``(start, end)``, optionally filtered by ``condition``."""
    span = struct("start", "end")
    return sort_array(
        collect_list(span if condition is None else when(condition, span))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
