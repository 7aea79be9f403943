"""Test phrase search and contamination detection against a brute-force scan of every position."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted,
    create_documents_df,
    random_text,
    read_source_rows,
    sha256,
    write_source,
)
from tillsight.llm.decontamination import flag_contamination
from tillsight.llm.phrases import build_index, find_phrases
from tillsight.llm.queries import benchmark_contamination


def tokens(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def assert_matches_brute_force(spark, source_dir: str) -> list[dict]:
    items_by_ngram = defaultdict(set)
    for item in read_source_rows(source_dir, "benchmark"):
        words = tokens(item["text"])
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(str(item["item_id"]))
    rows = collect_sorted(benchmark_contamination(spark, source_dir))
    ngram_sizes = set(map(len, items_by_ngram))
    for row, doc in zip(rows, read_source_rows(source_dir, "documents"), strict=True):
        words = tokens(doc["text"])
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in items_by_ngram
        ]
        n_matched = len({pos for span in spans for pos in range(*span)})
        items = sorted(
            {item for start, end in spans for item in items_by_ngram[words[start:end]]}
        )
        expected = [
            len(words),
            n_matched,
            len(items),
            sha256(",".join(items)),
            n_matched > 0 and 20 * n_matched >= len(words),
        ]
        assert list(row.values())[1:6] == expected
    return rows


def test_sample_matches_brute_force(spark, sample):
    assert any(row["contaminated"] for row in assert_matches_brute_force(spark, sample))


def test_edge_case_texts_short_items_and_threshold_boundary(spark, sample, tmp_path):
    long_item = random_text(30, 1)
    single_ngram = random_text(13, 2)
    items = {
        9: long_item,
        10: long_item,
        11: single_ngram,
        12: "Two, three!",
        13: "x",
        14: None,
        15: "?!",
        16: "é É",
        17: "la " * 20,
    }
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.replace(" ", "_"),
        long_item.upper(),
        "la " * 5000,
        "la " * 12,
        random_text(30_000, 3) + " " + long_item,
    ]
    texts += [f"{single_ngram} {random_text(count, 4)}" for count in (247, 248)]
    docs = [{"doc_id": i, "text": text} for i, text in enumerate(texts)]
    benchmark = [{"item_id": i, "text": text} for i, text in items.items()] * 2
    rows = assert_matches_brute_force(
        spark, write_source(tmp_path, sample, documents=docs, benchmark=benchmark)
    )
    assert [row["contaminated"] for row in rows[-2:]] == [True, False]


@pytest.mark.parametrize("slop, n_lists", [(0, 1), (2, 3)])
def test_phrase_and_proximity_matches(spark, table, slop, n_lists):
    rng = random.Random(0)
    texts = [
        rng.choices("abcdefg", range(1, 8), k=rng.randrange(40)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdefgh", k=rng.randint(1, 6)) for _ in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        word_at = dict(enumerate(text))
        for phrase_id, phrase in enumerate(phrases):
            for start in range(-slop, len(text)):
                shifts = [
                    [k for k in range(slop + 1) if word_at.get(i + k) == w]
                    for i, w in enumerate(phrase, start)
                ]
                if all(shifts) and any(0 in word_shifts for word_shifts in shifts):
                    expected.append(
                        (
                            doc_id,
                            phrase_id,
                            start,
                            len(phrase),
                            all(0 in word_shifts for word_shifts in shifts),
                        )
                    )
    docs = create_documents_df(spark, [" ".join(text) for text in texts])
    phrases_df = table(enumerate(phrases), "phrase_id long, words array<string>")
    assert (
        sorted(
            find_phrases(build_index(docs), docs, phrases_df, slop, n_lists).collect()
        )
        == expected
    )


def test_persisted_index_finds_matches_with_an_inserted_word(spark, table, tmp_path):
    words = random_text(13, 5).split()
    docs = create_documents_df(
        spark, [" ".join(["so", *words]), " ".join([*words[:6], "well", *words[6:]])]
    )
    build_index(docs).write.parquet(str(tmp_path / "index"))
    benchmark = table([("q1", " ".join(words))], "item_id string, text string")
    exact_match, near_match = collect_sorted(
        flag_contamination(
            docs, benchmark, index=spark.read.parquet(str(tmp_path / "index"))
        )
    )
    assert (exact_match["spans"], exact_match["items"], exact_match["near_items"]) == (
        [{"start": 1, "end": 14}],
        ["q1"],
        [],
    )
    assert (
        near_match["contaminated"],
        near_match["items"],
        near_match["near_items"],
    ) == (False, [], ["q1"])
