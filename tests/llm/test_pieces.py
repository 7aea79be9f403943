"""Test n-best segmentation against a dynamic programming reference, and check for lossless round trips."""

from __future__ import annotations

import heapq

import pytest
from pyspark.sql.functions import array_prepend, col, explode, transform
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    random_text,
    read_source_rows,
)
from tillsight.llm.lattice import Vocabulary
from tillsight.llm.pieces import alternative_ids, decode_pieces, encode_pieces
from tillsight.llm.queries import PIECE_MODEL, piece_segmentations, tokenizer_file


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


def reference_n_best_scores(
    text: str | None, piece_scores: dict[str, float], n_best: int
) -> list[float]:
    text, unknown_score, best_scores = (
        " " + text if text else "",
        min(piece_scores.values()) - 10,
        [[0.0]],
    )
    for end in range(1, len(text) + 1):
        edge_scores = {end - 1: unknown_score} | {
            i: piece_scores[text[i:end]]
            for i in range(end)[-16:]
            if text[i:end] in piece_scores
        }
        best_scores.append(
            heapq.nlargest(
                n_best,
                (
                    prefix_score + score
                    for i, score in edge_scores.items()
                    for prefix_score in best_scores[i]
                ),
            )
        )
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 4, 12])
def test_segmentations_are_optimal_distinct_and_lossless(
    spark, vocabulary, model, n_best
):
    texts = [
        *EDGE_CASE_TEXTS,
        "the the the the the",
        "  two  spaces ",
        "a▁b",
        "梦龘 <s>",
        "z" * 3000,
        random_text(9000, 0),
    ]
    texts += [random_text(count, count) for count in range(1, 30)]
    piece_scores = {
        model.id_to_piece(i).replace("▁", " "): model.get_score(i)
        for i in range(259, model.piece_size())
    }
    encoded_df = encode_pieces(create_documents_df(spark, texts), vocabulary, n_best)
    alternative_paths = transform(
        "alternatives", lambda alternative: alternative_ids(col("ids"), alternative)
    )
    paths_df = encoded_df.withColumn(
        "paths", array_prepend(alternative_paths, col("ids"))
    )
    for row, text in zip(collect_sorted(paths_df), texts, strict=True):
        actual_scores = [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        assert actual_scores == reference_n_best_scores(text, piece_scores, n_best)
        assert (
            len(set(map(tuple, row["paths"]))) == len(actual_scores)
            and row["round_trip"]
        )
        if not any(map(model.is_byte, row["ids"])):
            assert [
                sum(map(model.get_score, ids)) for ids in row["paths"]
            ] == actual_scores
    decoded_df = decode_pieces(
        paths_df.select("doc_id", explode("paths").alias("ids")), vocabulary
    )
    assert all(
        row["text"] == (texts[row["doc_id"]] or "")
        for row in collect_sorted(decoded_df)
    )


def test_sentencepiece_decodes_sample_to_original_text(spark, sample, model):
    for row, doc in zip(
        collect_sorted(piece_segmentations(spark, sample)),
        read_source_rows(sample, "documents"),
        strict=True,
    ):
        assert model.decode(row["ids"]) == doc["text"]


def test_decodes_null_ids_control_tokens_and_invalid_utf8(table, vocabulary, model):
    rows = [
        (0, None),
        (1, [1, *model.encode("Hi there"), 2]),
        (2, [model.piece_to_id("<0xC3>")]),
    ]
    decoded_df = decode_pieces(table(rows, "doc_id long, ids array<int>"), vocabulary)
    assert [row["text"] for row in collect_sorted(decoded_df)] == [
        "",
        "Hi there",
        "\ufffd",
    ]
