"""Quality filters: fixed length and repetition thresholds, then robust outlier detection by language and source."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    substring_index,
    transform,
    when,
)

from tillsight.llm.frames import WORD_PATTERN, extract_matches, stored, select_texts
from tillsight.llm.robust import chi_square_quantile, with_robust_distance

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Smooths the denominator so that one repeated line does not make a short text an outlier.
PRIOR_LINES = 10
# Noise floor per feature: a difference this small says nothing about quality, however low the group's variance.
FEATURE_NOISE = {
    "word_length": 0.08,
    "symbols": 0.04,
    "capitals": 0.06,
    "line_repeats": 0.15,
    "word_repeats": 0.15,
}


def text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return word, character and line counts for each text, along with ``doc_id`` and ``extra_cols``.

    ``word_chars`` counts code points in words, ``n_lines`` lines containing a word, ``n_dup_lines`` those that
    duplicate an earlier line, and ``n_repeat_words`` the words in any trigram that occurs more than once.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = select_texts(docs, *extra_cols).withColumns(
        {"words": extract_matches("text", WORD_PATTERN), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(col("words")))
    return with_trigrams.select(
        "doc_id",
        *extra_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram suffixed with its position, sorted so that equal trigrams are adjacent."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(
        transform(
            first_words,
            lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2], i),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def get_word_positions(trigram: Column) -> Column:
        start = substring_index(trigram, " ", -1).cast("int")
        return sequence(start, start + 2)

    def get_repeated_positions(trigram: Column, i: Column) -> Column:
        next_trigram = get(trigrams, i + 1)
        is_duplicate = substring_index(trigram, " ", 3) == substring_index(
            next_trigram, " ", 3
        )
        return when(
            is_duplicate,
            concat(get_word_positions(trigram), get_word_positions(next_trigram)),
        )

    return size(
        array_distinct(
            flatten(array_compact(transform(trigrams, get_repeated_positions)))
        )
    )


def _quality_features() -> dict[str, Column]:
    """Return features normalised by text length, with a log or square-root transform to reduce skewness."""
    return {
        "word_length": log(col("word_chars") / col("n_words")),
        "symbols": sqrt(col("n_symbols") / col("word_chars")),
        "capitals": sqrt(col("n_capitals") / col("word_chars")),
        "line_repeats": sqrt(col("n_dup_lines") / (col("n_lines") + PRIOR_LINES)),
        "word_repeats": sqrt(col("n_repeat_words") / col("n_words")),
    }


def judge_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    support: float = 0.6,
    confidence: float = 0.99999,
    min_documents: int = 100,
) -> DataFrame:
    """Return the ``text_statistics`` of every row with ``base_failed``, two distances and a ``kept`` flag.

    A text fails the base rules if it has fewer than 50 words, including null and empty texts, or if more than half
    of its words are repeated. It then has null distances and is excluded from the estimates. Any other text is
    rejected if its robust Mahalanobis ``distance`` within its ``by`` group exceeds the cutoff at the chi-square
    quantile ``confidence``. Outliers can make up a fraction ``1 - support`` of a group and still be detected.

    In a group of mostly low-quality texts, the good texts are the outliers. A text is therefore also kept if its
    ``overall_distance`` shows that it is typical of the whole corpus. A null language or source forms its
    own group, and groups smaller than ``min_documents`` fall back to a coarser grouping.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    stats = stored(text_statistics(docs, *by)).withColumn("base_failed", base_failed)
    features = stats.filter(~col("base_failed")).withColumns(_quality_features())
    scored = with_robust_distance(
        features, FEATURE_NOISE, by, support, min_documents
    ).drop(*FEATURE_NOISE)
    max_distance = math.sqrt(chi_square_quantile(confidence, len(FEATURE_NOISE)))
    passes_filters = ~col("base_failed") & (
        least("distance", "overall_distance") <= max_distance
    )
    return scored.unionByName(
        stats.filter("base_failed"), allowMissingColumns=True
    ).withColumn("kept", passes_filters)
