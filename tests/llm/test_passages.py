"""Test compact windows against recursive Cartesian trees, and passage matching against a pairwise comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    create_documents_df,
    apply_random_edits,
    random_text,
    read_source_rows,
    split,
)
from tillsight.llm import passage_search
from tillsight.llm.batches import map_groups
from tillsight.llm.compact_windows import build_compact_windows
from tillsight.llm.passages import _repeated_signatures, find_passages, remove_passages
from tillsight.llm.queries import near_duplicate_passages, read_table


def passage_sets(text: str) -> list[set]:
    words = split(text)
    shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
    return [set(shingles[i : i + 46]) for i in range(len(words) - 49)]


def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width():
    hashes = np.random.default_rng(0).integers(40, size=400).astype(np.uint64) << 40
    offsets = [0, 0, 3, 10, 200, 400]

    def iter_nodes(values: np.ndarray, left: int, right: int) -> Iterator[tuple]:
        if right - left >= 7:
            min_pos = left + values[left:right].argmin()
            yield from [
                *iter_nodes(values, left, min_pos),
                (values[min_pos], left, min_pos, right),
            ]
            yield from iter_nodes(values, min_pos + 1, right)

    expected = [
        (i, *node)
        for i, (a, b) in enumerate(pairwise(offsets))
        for node in iter_nodes(hashes[a:b], 0, b - a)
    ]
    assert list(zip(*build_compact_windows(hashes, np.array(offsets), 7))) == expected


def test_recall_and_precision_against_brute_force(spark):
    texts = [
        f"{random_text(15, i)} {apply_random_edits(random_text(70, -1 - i // 3), i % 3, i)} {random_text(15, 500 + i)}"
        for i in range(90)
    ]
    shingle_sets, expected = list(map(passage_sets, texts)), set()
    for earlier, later in combinations(range(len(texts)), 2):
        if set.union(*shingle_sets[earlier]) & set.union(*shingle_sets[later]):
            for start, later_set in enumerate(shingle_sets[later]):
                if any(
                    5 * len(later_set & earlier_set) >= 4 * len(later_set | earlier_set)
                    for earlier_set in shingle_sets[earlier]
                ):
                    expected |= {(later, start + k) for k in range(50)}
    matches = find_passages(create_documents_df(spark, texts)).collect()
    actual = {
        (match.doc_id, pos)
        for match in matches
        for pos in range(match.start, match.end)
    }
    assert actual <= expected
    assert (
        len({doc_id for doc_id, _ in actual})
        >= 0.95 * len({doc_id for doc_id, _ in expected})
        > 30
    )
    injected = {(doc_id, pos) for doc_id, pos in expected if 15 <= pos < 85}
    assert len(actual & injected) >= 0.95 * len(injected)


def test_earlier_excerpts_and_edited_copies_do_not_mask_exact_duplicates(spark):
    passages = [random_text(60, i) for i in range(40)]
    originals = [random_text(400, -i) for i in range(1, 11)]
    partial_matches = [" ".join(text.split()[:35]) for text in passages] + [
        apply_random_edits(text, 25, 0) for text in originals
    ]
    docs = create_documents_df(
        spark, [*partial_matches, *passages, *originals, *passages, *originals]
    )
    assert [
        row["text"]
        for row in collect_sorted(remove_passages(docs, find_passages(docs)))[100:]
    ] == [""] * 50


def test_finds_passage_made_entirely_of_common_phrases(spark):
    passages = [random_text(80, i) for i in range(20)]
    phrases = [
        " ".join(text.split()[start : start + 12])
        for text in passages
        for start in range(0, 80, 7)
    ]
    # Repeat each phrase so its document contains only its own shingles and is the first occurrence of its min-hashes.
    earlier_texts = [f"{phrase} " * 5 for phrase in phrases]
    docs = create_documents_df(
        spark, [*earlier_texts, *passages, *(f"{text} again" for text in passages)]
    )
    assert [
        row["text"]
        for row in collect_sorted(remove_passages(docs, find_passages(docs)))[-20:]
    ] == [" again"] * 20


def test_removes_duplicates_and_keeps_first_occurrence(spark, many_partitions):
    passage = random_text(50, 1)
    short_passage = random_text(40, 2)
    texts = [
        f"{random_text(20_000, 3)} {passage}",
        *(f"p{i} {passage.replace('k', 'K')}\nq{i}" for i in range(100)),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *(f"{random_text(60, i)} {short_passage}" for i in range(10, 20)),
    ]
    docs = create_documents_df(spark, [*texts, *clean_texts, "la " * 300, "la " * 200])
    first, *rows, _, periodic = collect_sorted(
        remove_passages(docs, find_passages(docs))
    )
    assert (first["duplicated"], first["text"]) == (
        [{"start": 20_000, "end": 20_050}],
        texts[0],
    )
    assert [(row["text"], row["source_ids"][0]) for row in rows[:100]] == [
        (f"p{i} \nq{i}", 0) for i in range(100)
    ]
    assert [(row["text"], row["duplicated"]) for row in rows[100:]] == [
        (text or "", []) for text in clean_texts
    ]
    assert periodic["text"] == " "


def test_removes_entire_periodic_run_when_a_shorter_run_comes_first(spark):
    patterns = ["la ", f"{random_text(7, 1)} ", f"{random_text(30, 2)} "]
    short_runs = [pattern * n for pattern, n in zip(patterns, (60, 9, 3))]
    long_runs = [pattern * n for pattern, n in zip(patterns, (5000, 700, 160))]
    docs = create_documents_df(spark, [*short_runs, *long_runs, *long_runs])
    for row in collect_sorted(remove_passages(docs, find_passages(docs)))[3:]:
        assert (
            row["duplicated"] == row["removed"] == [{"start": 0, "end": row["n_words"]}]
        )


def test_finds_templated_duplicates_despite_earlier_partial_matches(spark):
    def render_template(values: tuple) -> str:
        words = random_text(52, "template").split()
        words[5::20] = (f"v{value}" for value in values)
        return " ".join(words)

    # Each value first appears alongside two that occur nowhere else, and any two instances differ in at least two values.
    partial_matches = [
        render_template([v if k == slot else slot * 6 + v + 10 for k in range(3)])
        for slot in range(3)
        for v in range(6)
    ]
    instances = [
        render_template((a, b, (a + b) % 6)) for a, b in product(range(6), repeat=2)
    ]
    docs = create_documents_df(
        spark,
        [
            *partial_matches,
            *instances,
            *(f"p{i} {instance} q{i}" for i, instance in enumerate(instances)),
        ],
    )
    rows = collect_sorted(remove_passages(docs, find_passages(docs)))
    assert [row["duplicated"] for row in rows[:54]] == [[]] * 18 + [
        [{"start": 0, "end": 52}]
    ] * 36
    assert [(row["text"], row["source_ids"]) for row in rows[54:]] == [
        (f"p{i}  q{i}", [18 + i]) for i in range(36)
    ]


@pytest.mark.parametrize("block_windows", [4096, 5])
def test_word_coverage_matches_brute_force(spark, monkeypatch, block_windows):
    monkeypatch.setattr("tillsight.llm.passages.BLOCK_WINDOWS", block_windows)
    texts = [
        f"{random_text(i % 7, i)} {apply_random_edits(random_text(70, -1 - i % 2), i % 4, i)} {random_text(i % 5, -i)}"
        for i in range(40)
    ]
    texts += [
        apply_random_edits(
            f"{random_text(1 + i % 3 * 8, 0)} " * (130 // (1 + i % 3 * 8) - i // 3),
            i % 2,
            i,
        )
        for i in range(9)
    ]
    texts += [
        *texts[::9],
        f"{random_text(60, 'twice')} {apply_random_edits(random_text(60, 'twice'), 1, 0)}",
    ]
    passages = []
    for doc_id, words in enumerate(map(split, texts)):
        shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
        passages += [
            (doc_id, i, shingles[i : i + 46], set(shingles[i : i + 46]))
            for i in range(len(words) - 49)
        ]

    def trim_to_shared(passage: tuple, shared_shingles: set) -> set:
        doc_id, start, shingles, _ = passage
        positions = [
            start + i
            for i, shingle in enumerate(shingles)
            if shingle in shared_shingles
        ]
        return {(doc_id, pos) for pos in range(positions[0], positions[-1] + 5)}

    expected_duplicates = set()
    expected_sources = set()
    for earlier, later in combinations(passages, 2):
        shared_shingles = earlier[3] & later[3]
        is_non_overlapping = earlier[0] < later[0] or earlier[1] + 50 <= later[1]
        if is_non_overlapping and 9 * len(shared_shingles) >= 4 * (
            len(earlier[3]) + len(later[3])
        ):
            expected_duplicates |= trim_to_shared(later, shared_shingles)
            expected_sources |= trim_to_shared(earlier, shared_shingles)
    matches = find_passages(create_documents_df(spark, texts)).collect()
    assert {
        (m.doc_id, pos) for m in matches for pos in range(m.start, m.end)
    } == expected_duplicates
    actual_sources = {
        (m.source_id, pos)
        for m in matches
        for pos in range(m.source_start, m.source_end)
    }
    assert expected_sources - expected_duplicates <= actual_sources <= expected_sources


def test_removes_near_duplicate_within_a_document(spark):
    passage = random_text(60, 1).split()
    near_duplicate = " ".join([*passage[:30], "changed", *passage[31:]])
    texts = [
        f"{' '.join(passage)} {random_text(100, 2)} {near_duplicate} end",
        "la " * 99,
        "lu " * 300,
    ]
    docs = create_documents_df(spark, texts)
    edited, overlapping, periodic = collect_sorted(
        remove_passages(docs, find_passages(docs))
    )
    assert edited["duplicated"] == [{"start": 0, "end": 60}, {"start": 160, "end": 220}]
    assert (edited["text"], edited["source_ids"]) == (
        texts[0].replace(near_duplicate, ""),
        [0],
    )
    assert (overlapping["text"], overlapping["duplicated"]) == (texts[1], [])
    assert periodic["removed"] == [{"start": 50, "end": 300}]


def test_sample_flags_all_exact_duplicates_and_no_unrelated_documents(spark, sample):
    def find_docs_with_duplicate_ngrams(n_words: int) -> tuple[set[int], set[int]]:
        doc_ids_by_ngram, self_duplicate_ids = {}, set()
        for doc in read_source_rows(sample, "documents"):
            words = split(ascii_lower(doc["text"]))
            first_positions = {}
            for start in range(len(words) - n_words + 1):
                key = hash(tuple(words[start : start + n_words]))
                doc_ids_by_ngram.setdefault(key, set()).add(doc["doc_id"])
                if first_positions.setdefault(key, start) + n_words <= start:
                    self_duplicate_ids.add(doc["doc_id"])
        return {
            doc_id
            for ids in doc_ids_by_ngram.values()
            if len(ids) > 1
            for doc_id in ids
        }, self_duplicate_ids

    flagged_ids = {
        row["doc_id"]
        for row in collect_sorted(near_duplicate_passages(spark, sample))
        if row["has_duplicate"]
    }
    # Near-duplicate passages differ by at most one word, so about half a passage must match exactly.
    cross_doc_ids, within_doc_ids = find_docs_with_duplicate_ngrams(23)
    assert (
        set.union(*find_docs_with_duplicate_ngrams(50))
        <= flagged_ids
        <= cross_doc_ids | within_doc_ids
    )
    for match in (
        find_passages(read_table(spark, sample, "documents"))
        .filter("end - start >= 50")
        .collect()
    ):
        assert {match.doc_id, match.source_id} <= (
            within_doc_ids if match.doc_id == match.source_id else cross_doc_ids
        )


def test_windows_identical_across_hash_functions_are_searched_once(spark):
    matches = find_passages(create_documents_df(spark, ["la " * 300])).collect()
    assert len(matches) == len(set(matches)) > 1


def test_passages_pruned_by_sketches_are_not_indexed(monkeypatch):
    monkeypatch.setattr(
        passage_search._PassageSearch,
        "_index",
        lambda *_: pytest.fail("An index was built in vain"),
    )
    tokens = np.array(
        [[first_token] + [99] * 45 for first_token in (1, 2, 3, 3)], np.uint32
    ).ravel()
    spans = passage_search.find_similar_spans(
        tokens, np.arange(5) * 46, np.ones(4, int), np.arange(4) * 100, 46, 50, 0.8
    )
    assert spans.T.tolist() == [[300, 346, 200, 246]]


def test_signatures_are_counted_in_batches_across_partitions(spark, monkeypatch):
    def spy_map_groups(df, *args, **kwargs):
        shuffle_row_counts.append(df.count())
        return map_groups(df, *args, **kwargs)

    def parse_signatures(batch):
        return np.array(" ".join(batch["text"].to_pylist()).split(), np.int64).view(
            np.uint64
        )

    shuffle_row_counts = []
    doc_signatures = [
        range(-2_000, 2_000),
        [-2_000, 0, 5_000, 5_000],
        [6_000] * 9,
        [],
        [1_999, 7_000],
    ]
    monkeypatch.setattr("tillsight.llm.passages.map_groups", spy_map_groups)
    docs = create_documents_df(
        spark, [" ".join(map(str, values)) for values in doc_signatures]
    ).repartition(5)
    actual = _repeated_signatures(docs, parse_signatures).collect()
    assert sorted(row.signature for row in actual) == [-2_000, 0, 1_999, 5_000, 6_000]
    assert shuffle_row_counts[0] < 100


def test_trims_sources_only_for_retained_matches(monkeypatch):
    def spy_trimmed(self, passages, matched_passages):
        sources.extend(passages[passages < matched_passages])
        return original_trimmed(self, passages, matched_passages)

    sources = []
    original_trimmed = passage_search._PassageSearch._trimmed
    monkeypatch.setattr(passage_search._PassageSearch, "_trimmed", spy_trimmed)
    tokens = np.array([*[98] * 9, *range(60), *[99] * 9, *range(60)], np.uint32)
    search = passage_search._PassageSearch(
        tokens, np.array([0, 69, 138]), np.ones(2, int), np.array([0, 100]), 46, 50, 0.8
    )
    spans = search.run(passage_search.EARLIER)
    assert spans.T.tolist() == [[78, 114, 9, 45], [92, 137, 23, 68]]
    assert len(sources) == 2
