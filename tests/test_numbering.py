"""Tests for row numbering and running totals across multiple partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import desc

from tests.support import column, collect_by_key, collect_rows
from tillsight.operators import numbering

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_surrogate_keys_are_contiguous_and_deterministic(table, configure):
    ids = [(f"id{i}",) for i in range(2_000)]
    first_run = collect_by_key(
        numbering.with_surrogate_key(table(ids, "id string"), "key", ["id"], after=10),
        "id",
    )
    assert sorted(row["key"] for row in first_run.values()) == list(range(11, 2_011))

    configure({"spark.sql.shuffle.partitions": 3})
    reordered_df = table(ids[::-1], "id string").repartition(5)
    assert (
        collect_by_key(
            numbering.with_surrogate_key(reordered_df, "key", ["id"], after=10), "id"
        )
        == first_run
    )


def test_duplicate_rows_get_distinct_row_numbers(table):
    duplicates_df = table([("same",)] * 300, "id string").repartition(7)
    assert sorted(
        column(numbering.with_row_number(duplicates_df, "number"), "number")
    ) == list(range(1, 301))


def test_rank_breaks_large_ties_by_last_sort_column(table):
    rows = [(5 if i % 2 else i % 17, f"id{i}") for i in range(1_000)]
    ranked = collect_by_key(
        numbering.with_rank(
            table(rows, "score int, id string"), "rank", desc("score"), "id"
        ),
        "rank",
    )
    ordered_rows = [
        (ranked[rank]["score"], ranked[rank]["id"]) for rank in range(1, 1_001)
    ]
    assert ordered_rows == sorted(rows, key=lambda row: (-row[0], row[1]))


def test_running_totals_handle_large_small_and_null_groups(table):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{i % 40}"]), i, rng.randrange(9))
        for i in range(600)
    ]
    df = table(rows, "name string, at int, amount int")
    totals = collect_rows(
        numbering.with_running_totals(df, desc("at"), ["amount"], by=["name"])
    )
    assert len(totals) == len(rows)
    for row in totals:
        assert row["running_amount"] == sum(
            amount for name, i, amount in rows if name == row["name"] and i >= row["at"]
        )


def test_empty_input_returns_empty_output(table):
    empty_df = table([], "id string")
    assert numbering.with_surrogate_key(empty_df, "key", ["id"]).collect() == []
    assert numbering.with_rank(empty_df, "rank", "id").collect() == []
