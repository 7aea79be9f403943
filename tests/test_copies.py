"""Tests that deduplication shuffles only candidate duplicates and that stored ids are compressed."""

from __future__ import annotations

import pytest

from tests.support import column
from tillsight.operators import cleaning
from tillsight.sources.store import Store


@pytest.mark.parametrize("limit", [0, 100])
def test_removes_duplicates_and_keeps_distinct_rows_on_hash_collision(
    table, monkeypatch, limit
):
    monkeypatch.setattr(cleaning, "MAX_BROADCAST_KEYS", limit)
    # Hashing skips nulls, so the first two rows collide.
    rows = [("a", None), (None, "a"), (None, None), ("b", "c"), ("d", "e")]
    df = table([*rows, *rows[1:4], rows[3]], "x string, y string").toDF("x", "odd.name")
    assert sorted(
        map(tuple, cleaning.deduplicate_wide_rows(df, df.columns).collect()), key=str
    ) == sorted(rows, key=str)


def test_unique_rows_are_not_shuffled(spark):
    customers_df = spark.range(0, 200, 1, 4).selectExpr("string(id) AS customer_id")
    assert column(cleaning.clean(customers_df, "raw_customers"), "customer_id") == list(
        map(str, range(200))
    )


def test_stored_ids_are_compressed(spark, tmp_path):
    Store(spark, tmp_path).write(
        "ids", spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS id")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
        < 0.6 * 32 * 20_000
    )
