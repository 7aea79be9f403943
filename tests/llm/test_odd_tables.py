"""Test every query and pipeline stage on nulls, duplicate rows, conflicting column names and empty tables."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_sorted,
    apply_random_edits,
    random_text,
    write_source,
)
from tillsight.llm import queries
from tillsight.llm.frames import deduplicate_by_id, stored

PER_ROW_QUERIES = [
    queries.quality_outliers,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.piece_segmentations,
    queries.personal_data_spans,
]
PER_DOCUMENT_QUERIES = [
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
    queries.repeated_substrings,
    queries.token_records,
    queries.near_duplicate_passages,
]
CLEAN_TEXTS = {i: random_text(120 + i, i) for i in range(120)}
# The email address is synthetic.
INJECTED_TEXTS = {
    200: random_text(120, 200).replace(" ", "$$$ "),
    201: apply_random_edits(CLEAN_TEXTS[1], 1, 0),
    202: CLEAN_TEXTS[2],
    203: f"{random_text(100, 203)} {random_text(20, 'item')}",
    204: f"{random_text(100, 204)} kim@mail.example.org {random_text(20, 205)}",
}
TEXTS = CLEAN_TEXTS | INJECTED_TEXTS | dict(enumerate(EDGE_CASE_TEXTS, 300))
ROWS = [*TEXTS.items(), (0, CLEAN_TEXTS[0]), (1, None), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory, sample) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"),
        sample,
        documents=[
            {"doc_id": i, "text": text, "lang": "en" if i else None} for i, text in ROWS
        ],
        labels=[
            {"doc_id": i, "toxic": [0, 1, None][n % 3]} for n, (i, _) in enumerate(ROWS)
        ],
        pages=[
            {"page_id": i, "url": text and f"http://{text[:2]}/", "html": text}
            for i, text in ROWS
        ],
        benchmark=[
            {"item_id": i, "text": text}
            for i in (1, 1, None)
            for text in (random_text(20, "item"), None)
        ],
    )


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory, sample) -> str:
    return write_source(
        tmp_path_factory.mktemp("empty"),
        sample,
        documents=[],
        labels=[],
        pages=[],
        benchmark=[],
    )


@pytest.mark.parametrize("query", PER_ROW_QUERIES + PER_DOCUMENT_QUERIES)
def test_edge_case_tables(spark, odd_tables, query):
    expected = [i for i, _ in ROWS] if query in PER_ROW_QUERIES else TEXTS
    assert sorted(str(row[0]) for row in query(spark, odd_tables).collect()) == sorted(
        map(str, expected)
    )


@pytest.mark.parametrize(
    "query", [*PER_ROW_QUERIES, *PER_DOCUMENT_QUERIES, corpus_pipeline.run]
)
def test_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_deduplicate_by_id_keeps_row_with_max_text(table):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, "b", "z"),
        (2, None, "x"),
        (2, None, "x"),
        (None, "c", "x"),
    ]
    assert sorted(
        deduplicate_by_id(table(rows, "doc_id long, text string, row string")).collect()
    ) == [rows[2], rows[3]]


def test_each_stage_handles_its_injected_documents(spark, odd_tables):
    docs = queries.read_table(spark, odd_tables, "documents")
    input_dtypes, (*cleaning_stages, (_, encode)) = docs.dtypes, corpus_pipeline.STAGES
    for (_, stage), retained_ids in zip(
        cleaning_stages, [[201, 202, 203, 204], [203, 204], [204], [204]], strict=True
    ):
        docs = stored(stage(spark, docs, odd_tables))
        assert docs.dtypes == input_dtypes
        assert [row["doc_id"] for row in collect_sorted(docs)] == [
            *CLEAN_TEXTS,
            *retained_ids,
        ]
    expected = [
        *CLEAN_TEXTS.values(),
        INJECTED_TEXTS[204].replace("kim@mail.example.org", "[EMAIL]"),
    ]
    assert [(row["text"], row["n_chars"]) for row in collect_sorted(docs)] == [
        (text, len(text)) for text in expected
    ]
    assert {
        row[name] for row in collect_sorted(docs) for name in CONFLICTING_COLUMN_NAMES
    } == {"extra"}
    model = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.PIECE_MODEL))
    )
    assert [
        model.decode(row["ids"])
        for row in collect_sorted(encode(spark, docs, odd_tables))
    ] == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd_tables, stage):
    output_rows = stage(
        spark, queries.read_table(spark, odd_tables, "documents"), odd_tables
    ).collect()
    assert {row.doc_id for row in output_rows} >= {*CLEAN_TEXTS, 300, 301}
