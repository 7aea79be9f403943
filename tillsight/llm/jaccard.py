"""Near-duplicate detection using an exact Jaccard self-join of word n-gram sets with rare-first prefix filtering.

1. Count all n-grams and prune documents whose prefix contains only n-grams that occur nowhere else.
2. Deduplicate identical sets, keeping one representative document for each.
3. Sort the n-grams of the remaining sets by ascending frequency.
4. Group sets that share their most frequent prefix n-gram into blocks of bounded size.
5. Join blocks on prefix n-grams, applying the length and positional filters.
6. Within each block pair, filter the set pairs and verify each remaining candidate once.

Most blocks hold one or two sets. A large cluster of near-duplicates spans many blocks, so its comparisons are
distributed across tasks and produce counts and a spanning forest instead of one row per pair. Counting links
still requires comparing every pair in the cluster. If only the components are needed, each block is first
compared with one other block, and sets connected in that pass are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.arrays import group_start_mask, offsets_to_group_ids
from tillsight.llm.batches import (
    Batches,
    to_list_array,
    map_partitions,
    map_text_batches,
)
from tillsight.llm.components import connected_components
from tillsight.llm.frames import (
    broadcast_if_small,
    deduplicate_by_id,
    stored,
    select_texts,
)
from tillsight.llm.set_filters import SetBlock, find_similar_pairs, min_id_per_component
from tillsight.llm.words import shingle_hashes, split_words
from tillsight.operators.joins import skew_aware_join

# A token packs an n-gram's frequency class above this many hash bits, so rare n-grams sort first.
HASH_BITS = 56
SIZE_CLASSES_PER_DOUBLING = 2
# The corpus-wide count shuffles truncated hashes. A collision can only add candidate documents.
COUNTED_BITS = 48
BLOCK_TOKENS = 250_000
BLOCK_PAIR_COLUMNS = ("left_block", "right_block")


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    count_links: bool = True,
    block_sets: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per document, plus ``n_links`` if ``count_links`` is set.

    Each document is represented by its distinct shingles of ``shingle_words`` words, ASCII-lowercased and
    identified by 64-bit hashes. A shorter text forms a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. Null and empty texts are never linked.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts direct neighbors.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not at {threshold}."
        )
    sets = stored(
        _build_candidate_sets(
            select_texts(deduplicate_by_id(docs)), shingle_words, ratio
        )
    )
    candidates = sets.filter(col("digest").isNotNull())
    exact_groups = stored(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    representatives = broadcast_if_small(exact_groups.drop("digest"))
    distinct_sets = candidates.withColumnRenamed("doc_id", "node").join(
        representatives, "node"
    )
    edges = _similarity_join(
        stored(_order_tokens_by_frequency(stored(distinct_sets), ratio)),
        ratio,
        count_links,
        block_sets,
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_partners"))
    linked = exact_groups.join(degrees, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = coalesce("n_partners", lit(0)) + col("copies") - 1
    component = coalesce("component", "node").alias("component_id")
    grouped = candidates.join(
        stored(linked.select("digest", component, n_links.alias("n_links"))), "digest"
    )
    singletons = sets.filter(col("digest").isNull()).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    result = grouped.unionByName(singletons).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its sorted, distinct ``shingles``. All other columns must be longs."""
    other_cols = texts.drop("text").columns

    def hash_batch(batch: pa.RecordBatch) -> Sequence:
        hashes, offsets = shingle_hashes(split_words(batch["text"]), width)
        hashes = hashes.view(np.int64)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        distinct = np.flatnonzero(
            group_start_mask(hashes, offsets_to_group_ids(offsets))
        )
        return *batch.select(other_cols).columns, to_list_array(
            hashes[distinct], np.searchsorted(distinct, offsets)
        )

    return map_text_batches(
        texts,
        hash_batch,
        ", ".join([*(f"{name} long" for name in other_cols), "shingles array<long>"]),
    )


def _min_overlap(ratio: Fraction) -> Column:
    return expr(
        f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _build_candidate_sets(texts: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``shingles`` and ``digest`` if it shares enough shingles to match."""
    postings = _shingle_sets(texts, width).select(
        "doc_id", explode("shingles").alias("shingle")
    )
    by_hash = postings.groupBy(shiftrightunsigned("shingle", 64 - COUNTED_BITS))
    unique_shingles = by_hash.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    ).filter(col("n") == 1)
    unique_counts = stored(
        unique_shingles.groupBy("doc_id").agg(count("*").alias("n_own"))
    )
    sets = _shingle_sets(
        texts.join(broadcast_if_small(unique_counts), "doc_id", "left").fillna(
            0, ["n_own"]
        ),
        width,
    )
    with_size = sets.withColumn("n_shingles", size("shingles").cast("long"))
    may_match = (col("n_shingles") > 0) & (
        col("n_shingles") - col("n_own") >= _min_overlap(ratio)
    )
    digest = struct(
        xxhash64("shingles").alias("high"),
        xxhash64("n_shingles", "shingles").alias("low"),
    )
    candidate_cols = [
        when(may_match, col("shingles")).alias("shingles"),
        when(may_match, digest).alias("digest"),
    ]
    return with_size.select("doc_id", "n_shingles", *candidate_cols)


def _order_tokens_by_frequency(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Compute each set's shared ``tokens`` (rarest first), their ``prefix``, and the ``family`` blocking key.

    Sets with an empty prefix are dropped. ``family`` is the first token of the prefix's highest frequency class.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = stored(postings.groupBy("shingle").count().filter(col("count") > 1))
    frequency_class = floor(log2("count") * SIZE_CLASSES_PER_DOUBLING)
    token = shiftleft(frequency_class, HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - HASH_BITS
    )
    tokens = sort_array(collect_list(token)).alias("tokens")
    ordered = postings.join(frequencies, "shingle").groupBy("node").agg(tokens)
    prefix_length = (size("tokens") - _min_overlap(ratio) + 1).cast("int")
    with_size = ordered.join(
        sets.select("node", "n_shingles", "copies"), "node"
    ).filter(prefix_length > 0)
    with_prefix = with_size.withColumn("prefix", F.slice("tokens", 1, prefix_length))
    class_start = shiftleft(shiftright(element_at("prefix", -1), HASH_BITS), HASH_BITS)
    return with_prefix.withColumn(
        "family", F.filter("prefix", lambda token: token >= class_start)[0]
    )


def _similarity_join(
    sets: DataFrame, ratio: Fraction, count_links: bool, block_sets: int
) -> DataFrame:
    """Return ``_verified`` rows connecting all linked sets. With ``count_links``, each link is counted exactly once."""
    members = _assign_blocks(
        sets.withColumn("component", lit(None).cast("long")), block_sets
    )
    if count_links:
        return _verified(_candidate_block_pairs(members, ratio), members, ratio)
    multi_block = members.filter(col("n_blocks") > 1)
    seed_edges = _verified(
        stored(
            multi_block.select("first_block", "block")
            .toDF(*BLOCK_PAIR_COLUMNS)
            .distinct()
        ),
        multi_block,
        ratio,
    )
    members = _assign_blocks(
        sets.join(connected_components(seed_edges), "node", "left"), block_sets
    )
    return seed_edges.union(
        _verified(_candidate_block_pairs(members, ratio), members, ratio)
    )


def _assign_blocks(sets: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set to a ``block`` of sets with the same ``family`` and, if known, the same ``component``."""
    sets = sets.withColumn("kin", xxhash64("family", "component"))
    load = greatest(count("*") / block_sets, F.sum("n_shingles") / BLOCK_TOKENS)
    with_counts = sets.join(
        stored(sets.groupBy("kin").agg(ceil(load).alias("n_blocks"))), "kin"
    )
    salts = {
        "block": pmod(xxhash64("node"), "n_blocks"),
        "first_block": lit(0).cast("long"),
    }
    return stored(
        with_counts.withColumns(
            {name: xxhash64("kin", salt) for name, salt in salts.items()}
        )
    )


def _candidate_block_pairs(members: DataFrame, ratio: Fraction) -> DataFrame:
    """Find block pairs that share a prefix token and pass the length and positional filters.

    Blocks in the same known component share a ``party`` join key, so they are never paired with each other.
    """
    num, denom = ratio.as_integer_ratio()
    group_key = coalesce("component", "block").alias("party")
    postings = members.select(
        group_key,
        "block",
        "n_shingles",
        size("tokens").alias("n_tokens"),
        posexplode("prefix"),
    )
    size_bounds = [
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
    ]
    max_remaining = F.max(col("n_tokens") - col("pos")).cast("long").alias("room")
    index = stored(
        postings.groupBy(col("col").alias("token"), "party", "block").agg(
            *size_bounds, max_remaining
        )
    )
    token_groups = stored(index.select("token", "party").distinct())
    probes = (
        index.withColumnRenamed("party", "own_party")
        .join(token_groups, "token")
        .filter("own_party < party")
    )
    filters = f"""
        {denom} * least(a.largest, b.largest) >= {num} * greatest(a.smallest, b.smallest)
        AND {num + denom} * least(a.room, b.room) >= {num} * (a.smallest + b.smallest)
    """
    inter_block = (
        probes.alias("a")
        .join(index.alias("b"), ["token", "party"])
        .filter(filters)
        .select("a.block", "b.block")
    )
    intra_block = (
        members.filter(col("component").isNull())
        .groupBy("block")
        .count()
        .filter(col("count") > 1)
    )
    return stored(
        inter_block.union(intra_block.select("block", "block"))
        .toDF(*BLOCK_PAIR_COLUMNS)
        .distinct()
    )


def _verified(pairs: DataFrame, members: DataFrame, ratio: Fraction) -> DataFrame:
    """Verify candidate block pairs, returning ``(node, other, n_links)`` for each linked set in each pair.

    ``other`` is the smallest node id in the set's connected component within that block pair.
    """
    member = struct("node", "copies", "n_shingles", "tokens")
    blocks = members.groupBy("block").agg(collect_list(member))
    for key, side in zip(BLOCK_PAIR_COLUMNS, ("left", "right")):
        pairs = skew_aware_join(pairs, blocks.toDF(key, side), key)

    def verify_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in filter(len, batches):
            edges = [
                _compare_blocks(left.values, right.values, ratio)
                for left, right in zip(batch["left"], batch["right"])
            ]
            yield [np.concatenate(column) for column in zip(*edges)]

    other_block = when(col("left_block") != col("right_block"), col("right")).alias(
        "right"
    )
    return stored(
        map_partitions(
            pairs.select("left", other_block),
            verify_partition,
            "node long, other long, n_links long",
        )
    )


def _compare_blocks(
    left: pa.StructArray, right: pa.StructArray | None, ratio: Fraction
) -> Sequence[np.ndarray]:
    """Compare two blocks, or compare ``left`` with itself if ``right`` is None."""
    sides = [left] if right is None else [left, right]
    blocks = [_as_block(side) for side in sides]
    i, j = find_similar_pairs(blocks[0], blocks[-1], ratio)
    j = j if right is None else j + len(left)
    nodes, copies = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("node", "copies")
    )
    n_links = (
        np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
    ).astype(np.int64)
    return [
        column[n_links > 0]
        for column in (nodes, min_id_per_component(nodes, i, j), n_links)
    ]


def _as_block(members: pa.StructArray) -> SetBlock:
    tokens = members.field("tokens")
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    return SetBlock(
        members.field("n_shingles").to_numpy(),
        tokens.flatten().to_numpy(),
        offsets - offsets[0],
    )
