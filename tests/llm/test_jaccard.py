"""Test the Jaccard similarity join and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    random_text,
    read_source_rows,
    split,
)
from tillsight.llm import jaccard
from tillsight.llm.components import connected_components
from tillsight.llm.jaccard import near_duplicates
from tillsight.llm.queries import near_duplicate_groups


def brute_force_near_duplicates(
    texts: list[str | None], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    tokenized = [split(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and denominator * overlap >= numerator * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_id, max_id = sorted([component_ids[i], component_ids[j]])
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)
    )


def assert_both_modes_match_brute_force(
    spark, texts: list[str | None], threshold: str, width: int
) -> None:
    expected = brute_force_near_duplicates(texts, threshold, width)
    for count_links in (True, False):
        actual = near_duplicates(
            create_documents_df(spark, texts),
            float(threshold),
            width,
            count_links,
            block_sets=6,
        )
        assert sorted(actual.collect()) == [row[: 3 + count_links] for row in expected]


def test_sample_matches_brute_force(spark, sample):
    texts = [doc["text"] for doc in read_source_rows(sample, "documents")]
    assert sorted(
        near_duplicate_groups(spark, sample).collect()
    ) == brute_force_near_duplicates(texts)


def test_edge_case_texts_ties_chains_and_multi_block_group(spark, many_partitions):
    chain_words = random_text(200, 1).split()
    long_text = random_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(12, 3),
        random_text(14, 3),
        random_text(11, 4),
        random_text(13, 4),
        long_text,
        apply_random_edits(long_text, 300, 0),
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [apply_random_edits(random_text(100, 5), i % 4, i) for i in range(150)]
    random.Random(0).shuffle(texts)
    assert_both_modes_match_brute_force(spark, texts, "0.8", 5)


@pytest.mark.parametrize("threshold, width", [("0.5", 1), ("0.7", 2), ("1", 1)])
def test_dense_random_sets(spark, threshold, width):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop"[: 16 // width**2], k=rng.randrange(16)))
        for _ in range(300)
    ]
    assert_both_modes_match_brute_force(spark, texts, threshold, width)


def test_grouping_many_near_duplicates_compares_few_block_pairs(spark, monkeypatch):
    pair_counts = []
    original_verified = jaccard._verified

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    docs = create_documents_df(
        spark, [f"{random_text(60, 1)} n{i}" for i in range(1_600)]
    )
    assert {
        row.component_id
        for row in near_duplicates(docs, count_links=False, block_sets=16).collect()
    } == {0}
    assert sum(pair_counts) <= 3 * 1_600 / 16


def test_connected_components_of_path_and_star_graphs(table):
    path = random.Random(2).sample(range(-50, 50), 100)
    edges = [*pairwise(path), *((999, leaf) for leaf in range(100, 300)), (500, 500)]
    actual = dict(connected_components(table(edges, "node long, other long")).collect())
    assert actual == dict.fromkeys(range(-49, 50), -50) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )
