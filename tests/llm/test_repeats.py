"""Tests for exact substring deduplication against a brute-force reference that hashes every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    apply_random_edits,
    random_text,
    read_source_rows,
    sha256,
)
from tillsight.llm.queries import repeated_substrings
from tillsight.llm.repeats import remove_repeats


def brute_force_remove_repeats(
    texts: list[str | None], window: int, keep_first: bool
) -> list[dict]:
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + window]) for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    counts = Counter(key for keys in window_hashes for key in keys)
    seen = set()
    rows = []
    for doc_id, (data, keys) in enumerate(zip(encoded, window_hashes)):
        removal_mask = bytearray(len(data))
        for start, key in enumerate(keys):
            if key in seen if keep_first else counts[key] > 1:
                removal_mask[start : start + window] = b"x" * window
            seen.add(key)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            {"doc_id": doc_id, "n_bytes": len(data), "spans": spans, "kept": kept_bytes}
        )
    return rows


def test_sample_matches_brute_force(spark, sample):
    expected = [
        (
            row["doc_id"],
            row["n_bytes"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            sha256(row["kept"]),
        )
        for row in brute_force_remove_repeats(
            [doc["text"] for doc in read_source_rows(sample, "documents")],
            200,
            keep_first=False,
        )
    ]
    assert sorted(repeated_substrings(spark, sample).collect()) == expected


@pytest.mark.parametrize("keep_first", [True, False])
def test_edge_case_long_and_repetitive_texts_match_brute_force(
    spark, many_partitions, keep_first
):
    ascii_text = random_text(200, 1).encode("ascii", "ignore").decode()
    passage = random_text(50, 2)
    long_text = random_text(25_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "b" * 201,
        "c" * 3000,
        "é😀" * 300,
        f"è{ascii_text[:199]}é",
        f"¨{ascii_text[:199]}ê",
    ]
    texts += [
        f"<{ascii_text[300:499]}>",
        ascii_text[300:499],
        ascii_text[600:700],
        ascii_text[700:800],
        ascii_text[600:800],
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 400, 4)[50_000:],
        *(f"{random_text(9, i)} {passage} {random_text(9, -i)}" for i in range(60)),
    ]
    result_df = remove_repeats(
        create_documents_df(spark, texts), keep_first=keep_first, bucket_segments=16
    )
    assert collect_sorted(result_df) == brute_force_remove_repeats(
        texts, 200, keep_first
    )


@pytest.mark.parametrize(
    "window, keep_first, bucket",
    [(13, True, 999), (9, False, 999), (12, True, 8), (1, True, 99)],
)
def test_random_binary_texts_match_brute_force(spark, window, keep_first, bucket):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(60))) for _ in range(100)]
    result_df = remove_repeats(
        create_documents_df(spark, texts), window, keep_first, bucket
    )
    assert collect_sorted(result_df) == brute_force_remove_repeats(
        texts, window, keep_first
    )
