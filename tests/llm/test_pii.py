"""Test PII patterns, the tagger and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    read_source_rows,
    sha256,
)
from tillsight.llm.pii import find_pii, redact
from tillsight.llm.pii_patterns import PII_KINDS, passes_luhn, find_pattern_spans
from tillsight.llm.pii_training import train_tagger
from tillsight.llm.queries import personal_data_spans, read_table
from tillsight.llm.tagger import CORE, Tagger, viterbi

REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


@pytest.fixture(scope="module")
def tagger(spark, sample) -> Tagger:
    return train_tagger(read_table(spark, sample, "documents"))


def reference_matches(text: str) -> list[tuple[int, int, int]]:
    def is_valid(kind: int, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        has_valid_octets = kind == 1 and max(map(int, value.split("."))) <= 255
        return [
            True,
            has_valid_octets,
            14 <= len(digits) <= 19 and passes_luhn(digits),
            10 <= len(digits) <= 15,
        ][kind]

    matches = (
        (kind, match)
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(kind, match[0])
    )


def path_score(scores: np.ndarray, transitions: np.ndarray, tags: tuple) -> float:
    return scores[range(len(tags)), tags].sum() + sum(
        transitions[tag_pair] for tag_pair in pairwise(tags)
    )


def test_luhn():
    assert [
        passes_luhn([*map(int, "7992739871"), check_digit]) for check_digit in range(10)
    ] == [check_digit == 3 for check_digit in range(10)]


def test_patterns_match_reference_regexes_and_run_in_linear_time():
    rng = random.Random(0)
    fragments = [
        *"a_@.+- (é٣",
        "@b.c",
        "1.",
        "0255.",
        "256.",
        "7",
        "+49",
        "4111 1111 1111 1111",
        "12345",
    ]
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(3000)):
        assert sorted(find_pattern_spans(text)) == reference_matches(text)
    assert list(find_pattern_spans("1" * 300_000 + ".1.1.1 @")) == []


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    model = Tagger(
        *(
            rng.normal(size=shape)
            for shape in [(2, 128), (2, 12, 6), (2, 3, 3), 3, (3, 3)]
        )
    )
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        total = 0
        for scores, path in zip(np.moveaxis(model.scores(symbols), 2, 0), tags.T):
            all_path_scores = [
                path_score(scores, model.transitions, candidate)
                for candidate in product(range(3), repeat=4)
            ]
            total += np.logaddexp.reduce(all_path_scores) - path_score(
                scores, model.transitions, tuple(path)
            )
        return total / 2

    for param, gradient in zip(model, model.gradients(symbols, tags), strict=True):
        perturbation = rng.normal(size=param.shape) * 1e-7
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_viterbi_finds_best_path_for_each_segment():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(14, 3))
    transitions = rng.normal(size=(3, 3))
    bounds, expected = [0, 1, 7, 9, 14], []
    for start, end in pairwise(bounds):
        padded = np.pad(scores[start:end], ((1, 1), (0, 0)))
        paths = product(range(3), repeat=end - start)
        expected += max(
            (path_score(padded, transitions, (0, *path, 0)), path) for path in paths
        )[1]
    assert viterbi(scores, np.array(bounds[:-1]), transitions).tolist() == expected


def test_sample_includes_all_pattern_matches_plus_tagger_spans(spark, sample):
    n_docs_with_extra_spans = 0
    for row, doc in zip(
        collect_sorted(personal_data_spans(spark, sample)),
        read_source_rows(sample, "documents"),
        strict=True,
    ):
        matches = [
            f"{PII_KINDS[kind]}:{start}:{end}"
            for start, kind, end in reference_matches(doc["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(matches))
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(m.startswith(kind) for m in matches) for kind in PII_KINDS
        ]
        assert [span for span in row["spans"].split(",") if span in matches] == matches
        assert re.search("[0-9]", doc["text"]) or not row["spans"]
        n_docs_with_extra_spans += row["spans"] != ",".join(matches)
    assert n_docs_with_extra_spans > 0


def test_tags_unseen_formats_across_window_boundaries(spark, tagger):
    values = {
        "card": "5301 2209 8417 6651",
        "phone": "(202) 555-0143",
        "email": "inon.42[at]mail3.example.com",
    }
    cases = [
        (kind, start)
        for kind in values
        for start in [*range(CORE - 35, CORE + 5), 200_000]
    ]
    filler = "the onre of thinst " * 11_000
    texts = [
        f"{filler[-start:]}{values[kind]} and {filler[:80]}" for kind, start in cases
    ]
    expected = [
        [(kind, start, start + len(values[kind]), False)] for kind, start in cases
    ]
    rows = sorted(
        find_pii(
            create_documents_df(spark, [*texts, "in 1987 the 12 of 3.5 and"]), tagger
        ).collect()
    )
    assert sum(row.spans == spans for row, spans in zip(rows, expected)) >= 0.95 * len(
        cases
    )
    assert rows[-1].spans == []


def test_training_from_labelled_spans(spark, table):
    def make_labelled_example(i: int) -> tuple:
        prefix = random_text(10, i)
        value = f"tel/{7_000_000 + 7919 * i}"
        span = {
            "kind": "phone",
            "start": len(prefix) + 1,
            "end": len(prefix) + 1 + len(value),
        }
        return f"{prefix} {value} {random_text(10, -i)}", [
            span,
            span | {"end": 9999},
            None,
        ]

    schema = "text string, marks array<struct<kind: string, start: int, end: int>>"
    model = train_tagger(
        table([*map(make_labelled_example, range(100)), ("none", None)], schema),
        "marks",
        steps=200,
    )
    text, (span, *_) = make_labelled_example(333)
    assert collect_sorted(find_pii(create_documents_df(spark, [text]), model))[0][
        "spans"
    ] == [span | {"by_pattern": False}]


def test_redaction(spark, tagger):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 a@b.org, 10.0.0.1": "😀 [EMAIL], [IP]",
        "to x@10.0.0.1 or +1 (202) 555-0143 now": "to [EMAIL] or [PHONE] now",
        "the 5301220984176651 of it": "the [CARD] of it",
    }
    assert [
        row["text"]
        for row in collect_sorted(
            redact(create_documents_df(spark, list(cases)), tagger)
        )
    ] == list(cases.values())
