"""Tests for upserting newer exports into a published star schema."""

from __future__ import annotations

import pytest

from tests.markets import generate_edge_case_exports, write_exports
from tests.support import assert_same_rows, collect_by_key, collect_rows
from tillsight.operators import star
from tillsight.plans.updating import VersionedStarSchema, update_warehouse
from tillsight.warehouse import open_warehouse


def test_upsert_preserves_surrogate_keys_and_publishes_atomically(
    spark, odd, tmp_path, monkeypatch
):
    initial_exports = {
        name: rows[: len(rows) // 2]
        for name, rows in generate_edge_case_exports().items()
    }
    initial_exports["raw_orders"] = [
        (*order[:2], "placed", order[3]) for order in initial_exports["raw_orders"]
    ]
    output = str(tmp_path / "warehouse")
    update_warehouse(spark, write_exports(tmp_path / "older", initial_exports), output)
    old_snapshot = VersionedStarSchema(spark, output).current()

    with monkeypatch.context() as patch:
        patch.setattr(star, "fact_sales", None)
        with pytest.raises(TypeError):
            update_warehouse(spark, odd, output)
    assert VersionedStarSchema(spark, output).current().folder == old_snapshot.folder

    changes = collect_by_key(update_warehouse(spark, odd, output), "table_name")
    new_snapshot = VersionedStarSchema(spark, output).current()
    full_rebuild = open_warehouse(spark, odd)
    surrogate_keys = [
        key for name, key in star.PRIMARY_KEYS.items() if name != "dim_date"
    ]
    for name, key in star.PRIMARY_KEYS.items():
        assert_same_rows(
            new_snapshot.read(name).drop(*surrogate_keys),
            full_rebuild.star_table(name).drop(*surrogate_keys),
        )
        before, after = collect_by_key(old_snapshot.read(name), key), collect_by_key(
            new_snapshot.read(name), key
        )
        inserted_keys = after.keys() - before.keys()
        assert name == "dim_date" or sorted(after) == list(range(1, len(after) + 1))
        for key_value, row in before.items():
            assert all(
                after[key_value][column] == row[column]
                for column in star.NATURAL_KEYS.get(name, row)
            )
        assert list(changes[name].values())[1:] == [
            len(before),
            len(inserted_keys),
            sum(after[key_value] != row for key_value, row in before.items()),
            len(after),
            min(inserted_keys, default=None),
            max(inserted_keys, default=None),
        ]
    for dimension, natural_key in zip(star.SALES_DIMENSIONS, star.LINE_IDS):
        key = star.PRIMARY_KEYS[dimension]
        ids_by_key = {None: None} | {
            row[key]: row[natural_key]
            for row in collect_rows(new_snapshot.read(dimension))
        }
        assert all(
            ids_by_key[line[key]] == line[natural_key]
            for line in collect_rows(new_snapshot.read("fact_sales"))
        )

    rerun_changes = collect_rows(update_warehouse(spark, odd, output))
    assert {(row["rows_inserted"], row["rows_updated"]) for row in rerun_changes} == {
        (0, 0)
    }
