"""Tests for the CNN toxicity classifier: gradients, held-out accuracy and thresholds."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    read_source_rows,
    write_source,
)
from tillsight.llm.queries import toxicity_scores
from tillsight.llm.text_cnn import TextCnn
from tillsight.llm.toxicity import flag_toxicity, calibrate_language_thresholds


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = TextCnn(
        16,
        np.arange(9),
        *(rng.normal(size=shape) / 2 for shape in [(10, 3), (4, 4, 3), 4, 4, 1]),
    )
    hashes = rng.integers(9, size=(20, 2)).astype(np.uint64)
    offsets = np.array([0, 7, 7, 20])
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(hashes, offsets))).mean()

    dense_grads, embedding_rows, sparse_grads = model.gradients(
        hashes.astype(int) + 1, offsets, labels
    )
    embedding_grad = np.zeros_like(model.embeddings)
    np.add.at(embedding_grad, embedding_rows, sparse_grads)
    for param, gradient in zip(model[2:], [embedding_grad, *dense_grads], strict=True):
        perturbation = rng.normal(size=param.shape) * 1e-4
        base_loss = compute_loss()
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=0.02, abs=1e-7
        )
        param -= perturbation


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    # The default sample holds out only six toxic documents, too few for a meaningful F1 score.
    sample = str(Path(sample).with_name("sf0.1"))
    rows_by_id = {
        row["doc_id"]: row for row in collect_sorted(toxicity_scores(spark, sample))
    }
    labels = read_source_rows(sample, "labels")
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [label for label in labels if rows_by_id[label["doc_id"]]["held_out"]]
    confusion = Counter(
        (label["toxic"], rows_by_id[label["doc_id"]]["predicted"]) for label in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )

    for label in held_out:
        label["toxic"] = 1 - label["toxic"]
    docs = [
        doc | {"lang": None, "source": None}
        for doc in reversed(read_source_rows(sample, "documents"))
    ]
    rescored = collect_sorted(
        toxicity_scores(
            spark, write_source(tmp_path, sample, documents=docs, labels=labels)
        )
    )
    assert [row["score"] for row in rescored] == pytest.approx(
        [row["score"] for row in rows_by_id.values()], abs=1e-5
    )


def test_learns_word_order_and_flags_phrase_at_end_of_long_text(spark, table):
    phrases = ["go blarg", "blarg off", "off blarg", "go off"]
    texts = [
        f"{random_text(6, i)} {phrases[i % 4]} {random_text(6, -i)}" for i in range(600)
    ]
    labels_df = table(
        [(i, int(i % 4 == 1)) for i in range(500)], "doc_id long, toxic int"
    )
    texts += [random_text(30, 1) + " zz" * 50_000 + " BLARG, off!", *EDGE_CASE_TEXTS]
    flags = [
        row["flagged"]
        for row in collect_sorted(
            flag_toxicity(create_documents_df(spark, texts), labels_df)
        )
    ]
    assert flags[500:] == [i % 4 == 1 for i in range(100)] + [True] + [False] * len(
        EDGE_CASE_TEXTS
    )


def test_calibrates_thresholds_per_language(table):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.105, 0),
        ("de", 0.205, 1),
        (None, 0.705, 0),
        (None, 0.9, 1),
    ] * 2
    cases += [("fr", 0.1, 1), ("fr", 0.0, 0), ("en", 0.95, None)]
    df = table(
        [(i, *case) for i, case in enumerate(cases)],
        "doc_id long, lang string, score double, toxic int",
    )
    thresholds_df = calibrate_language_thresholds(df.drop("toxic"), df, min_per_class=2)
    assert dict(thresholds_df.collect()) == {"en": 0.5, "de": 0.2, None: 0.71}
