"""A positional inverted index with phrase and proximity search, implemented in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    extract_matches,
    deduplicate_by_id,
    stored,
    select_texts,
)

# Runs of ASCII letters, digits and non-ASCII characters. Ranges are tested in order, so the most common is first.
TOKEN_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"


def tokens(text: Column | str) -> Column:
    """Tokenize a text the same way as the index, lowercasing ASCII letters only."""
    return transform(extract_matches(text, TOKEN_PATTERN), ascii_lower)


def build_index(docs: DataFrame) -> DataFrame:
    """Return a posting ``(term, doc_id, position)`` for every word of every document. Write it out to reuse it.

    A term is the word's hash. The index is sharded by document, and each shard is sorted by term. This
    avoids a shuffle and spreads the posting list of a frequent word across all shards.
    """
    exploded_words = posexplode(extract_matches("text", TOKEN_PATTERN)).alias(
        "position", "word"
    )
    words = select_texts(deduplicate_by_id(docs)).select("doc_id", exploded_words)
    term = xxhash64(ascii_lower(col("word")))
    return words.select(term.alias("term"), "doc_id", "position").sortWithinPartitions(
        "term"
    )


def find_phrases(
    index: DataFrame,
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    n_lists: int = 3,
) -> DataFrame:
    """Return every match ``(doc_id, phrase_id, start, length, exact)`` of the phrases ``(phrase_id, words)``.

    A phrase matches at ``start`` if each word occurs at its expected position or up to ``slop`` positions
    later, and at least one word is not shifted. The match is ``exact`` if no word is shifted.

    The postings of each phrase's ``n_lists`` rarest words are shifted back by the word's offset in the phrase
    and intersected, rarest first. The few remaining candidates are verified against ``docs``, from which ``index``
    was built. This avoids the long posting lists of common words and rules out hash collisions.
    """
    probe_terms = stored(_rarest_terms(index, phrases, n_lists))
    slack = explode(sequence(lit(0), lit(slop))).alias("slack")

    def get_aligned_postings(rank: int) -> DataFrame:
        postings = index.join(
            broadcast_if_small(probe_terms.filter(col("rank") == rank)), "term"
        )
        return postings.select(
            "phrase_id", "doc_id", (col("position") - col("offset")).alias("origin")
        )

    positions = (
        get_aligned_postings(0)
        .select("*", slack)
        .withColumn("start", col("origin") - col("slack"))
    )
    for rank in range(1, n_lists):
        expected = positions.select("phrase_id", "doc_id", "start", slack)
        expected = expected.withColumn("origin", col("start") + col("slack"))
        positions = expected.join(
            get_aligned_postings(rank), ["phrase_id", "doc_id", "origin"], "left_semi"
        )
    candidates = stored(positions.select("phrase_id", "doc_id", "start").distinct())
    return _verify_candidates(
        candidates.join(phrases.select("phrase_id", "words"), "phrase_id"), docs, slop
    )


def _rarest_terms(index: DataFrame, phrases: DataFrame, n_lists: int) -> DataFrame:
    """Return ``(phrase_id, rank, term, offset)`` for fully indexed phrases. Short ones repeat their last-ranked term."""
    words = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
    terms = words.select("phrase_id", "offset", xxhash64("word").alias("term"))
    query_terms = broadcast_if_small(stored(terms.select("term").distinct()))
    frequencies = stored(index.join(query_terms, "term").groupBy("term").count())
    phrase_window = Window.partitionBy("phrase_id")
    ranked = terms.join(frequencies, "term", "left").withColumns(
        {
            "place": row_number().over(phrase_window.orderBy("count", "offset")) - 1,
            "length": count("*").over(phrase_window),
            "n_found": count("count").over(phrase_window),
        }
    )
    last_rank = when(col("place") == col("length") - 1, n_lists - 1).otherwise(
        col("place")
    )
    rarest = ranked.filter((col("place") < n_lists) & (col("n_found") == col("length")))
    return rarest.select(
        "phrase_id",
        explode(sequence("place", last_rank)).alias("rank"),
        "term",
        "offset",
    )


def _verify_candidates(candidates: DataFrame, docs: DataFrame, slop: int) -> DataFrame:
    """Verify each candidate against its document's tokens, tokenizing each document only once."""

    def add_shifts(candidate: Column) -> Column:
        def find_shift(word: Column, offset: Column) -> Column:
            expected = candidate["start"] + offset
            matching_shifts = [
                when(get("tokens", expected + shift) == word, shift)
                for shift in range(slop + 1)
            ]
            return coalesce(*matching_shifts, lit(slop + 1))

        shifts = transform(candidate["words"], find_shift)
        return candidate.withField("shifts", shifts).dropFields("words")

    candidate_list = collect_list(struct("phrase_id", "start", "words")).alias(
        "candidates"
    )
    candidates_by_doc = candidates.groupBy("doc_id").agg(candidate_list)
    tokenized = (
        select_texts(deduplicate_by_id(docs))
        .join(candidates_by_doc, "doc_id")
        .withColumn("tokens", tokens("text"))
    )
    with_shifts = tokenized.select(
        "doc_id", inline(transform("candidates", add_shifts))
    )
    matches = with_shifts.filter(
        (array_min("shifts") == 0) & (array_max("shifts") <= slop)
    )
    is_exact = array_max("shifts") == 0
    return matches.select(
        "doc_id",
        "phrase_id",
        "start",
        size("shifts").alias("length"),
        is_exact.alias("exact"),
    )
