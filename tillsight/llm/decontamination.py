"""Benchmark decontamination: detect and measure n-gram overlap between training documents and test items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillsight.llm.frames import total_span_length, merge_spans, collect_spans, stored
from tillsight.llm.phrases import build_index, find_phrases, tokens


def benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return ``(item_id, phrase_id, words)`` for each item's distinct n-grams of ``width`` words.

    A non-empty item with fewer than ``width`` words produces a single n-gram.
    """
    items_df = benchmark.select("item_id", tokens("text").alias("tokens")).filter(
        size("tokens") > 0
    )
    starts = explode(sequence(lit(1), greatest(size("tokens") - width + 1, lit(1))))
    ngrams_df = items_df.withColumn("first", starts).select(
        "item_id", F.slice("tokens", "first", width).alias("words")
    )
    return ngrams_df.distinct().withColumn("phrase_id", xxhash64("words"))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 2,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document describing its overlap with the ``(item_id, text)`` rows in ``benchmark``.

    ``spans`` holds the word ranges covered by exact n-gram matches, and ``n_hit`` is their total length.
    A document is ``contaminated`` if ``n_hit`` is nonzero and at least ``min_percent`` percent of ``n_words``.
    ``items`` lists the items with exact matches. ``near_items`` lists those that match only with words
    shifted by up to ``slop`` positions; they are reported for review and do not affect the flag.
    Pass a materialized ``index`` to reuse it.

    Null and empty texts have no words and never match. Duplicate items are counted once. An item with a
    null ID contributes to ``n_hit`` but is not listed.
    """
    index = stored(build_index(docs)) if index is None else index
    ngrams_df = stored(benchmark_ngrams(benchmark, window_words))
    matches_df = stored(
        find_phrases(
            index, docs, stored(ngrams_df.select("phrase_id", "words").distinct()), slop
        )
    )

    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item_id"))))

    exact_items = collect_item_ids(col("exact"))
    near_items = array_except(collect_item_ids(~col("exact")), exact_items)
    matches_by_doc = matches_df.join(
        ngrams_df.select("phrase_id", "item_id"), "phrase_id"
    ).groupBy("doc_id")
    exact_matches_df = matches_df.filter("exact").withColumn(
        "end", col("start") + col("length")
    )
    report_df = (
        docs.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .join(
            index.groupBy("doc_id").agg(count("*").alias("n_words")), "doc_id", "left"
        )
        .join(
            merge_spans(exact_matches_df, "doc_id")
            .groupBy("doc_id")
            .agg(collect_spans().alias("spans")),
            "doc_id",
            "left",
        )
        .join(
            matches_by_doc.agg(
                exact_items.alias("items"), near_items.alias("near_items")
            ),
            "doc_id",
            "left",
        )
        .fillna(0, ["n_words"])
        .withColumns(
            {name: coalesce(name, array()) for name in ("spans", "items", "near_items")}
        )
        .withColumn("n_hit", total_span_length("spans"))
    )
    n_hit = col("n_hit")
    return report_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )
