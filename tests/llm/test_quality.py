"""Test text statistics and robust distances against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    read_source_rows,
    split,
    random_words,
)
from tillsight.llm.quality import judge_quality, text_statistics
from tillsight.llm.queries import quality_outliers
from tillsight.llm.robust import (
    chi_square_quantile,
    chi_square_cdf,
    with_robust_distance,
)


def reference_text_statistics(text: str | None) -> dict:
    words = split(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_statistics_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c 1 a b c 10 a b cd",
        "x\n\n \nx\nx\r\n<b>#",
        "1 2 3 " * 9,
        random_text(40_000, 1),
    ]
    for row, text in zip(
        collect_sorted(text_statistics(create_documents_df(spark, texts))),
        texts,
        strict=True,
    ):
        assert reference_text_statistics(text).items() <= row.items()


def test_sample_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    rows = collect_sorted(quality_outliers(spark, sample))
    for row, doc in zip(rows, read_source_rows(sample, "documents"), strict=True):
        assert reference_text_statistics(doc["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    predictions = {row["doc_id"]: row["kept"] for row in rows if not row["base_failed"]}
    confusion_matrix = Counter(
        (row["quality"], predictions.get(row["doc_id"]))
        for row in read_source_rows(sample, "labels")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_chi_square_matches_published_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_cdf(5.9915, 2) == pytest.approx(0.95, abs=1e-5)


def test_distances_match_brute_force_minimum_covariance_determinant(table):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(12, 3)) @ np.triu(np.ones((3, 3))), rng.normal(0, 30, (4, 3))]
    )
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 3), 5)

    def estimate_covariance(subset: tuple) -> np.ndarray:
        return consistency_factor * np.cov(
            points[list(subset)].T, bias=True
        ) + 0.01 * np.eye(3)

    best_subset = min(
        combinations(range(16), 12),
        key=lambda subset: np.linalg.det(estimate_covariance(subset)),
    )
    centred = points - points[list(best_subset)].mean(0)
    expected = np.sqrt(
        (centred @ np.linalg.inv(estimate_covariance(best_subset)) * centred).sum(1)
    )
    points_df = table(
        [(i, *point) for i, point in enumerate(points)],
        "doc_id long, x double, y double, z double",
    )
    distances_df = with_robust_distance(
        points_df, dict.fromkeys("xyz", 0.1), [], min_rows=10
    )
    assert [row["distance"] for row in collect_sorted(distances_df)] == pytest.approx(
        expected
    )


def test_outliers_are_detected_per_source(table):
    def make_pipe_delimited_text(seed: int) -> str:
        return " | ".join(random_words(80, seed))

    groups = [
        ("en", "news", [random_text(80 + i, i) for i in range(120)], True),
        (
            "en",
            "news",
            [make_pipe_delimited_text(i) for i in range(15)]
            + [make_pipe_delimited_text(99)] * 100,
            False,
        ),
        (
            None,
            None,
            [*map(make_pipe_delimited_text, range(40)), random_text(80, 300)],
            True,
        ),
        ("en", "tiny", [random_text(80, 200)], True),
        (
            "en",
            "tiny",
            [make_pipe_delimited_text(200), make_pipe_delimited_text(201)],
            False,
        ),
    ]
    cases = [
        (text, lang, source, should_keep)
        for lang, source, texts, should_keep in groups
        for text in texts
    ]
    docs = table([(i, *case[:3], 0) for i, case in enumerate(cases)], DOCUMENT_COLUMNS)
    assert [
        row["kept"] for row in collect_sorted(judge_quality(docs, min_documents=25))
    ] == [case[3] for case in cases]
