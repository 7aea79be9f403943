"""Tests that large shared tables are computed once and that only required data is shuffled."""

from __future__ import annotations

import re

import pytest
from tillsight.operators import orders, quality
from tillsight.operators.joins import skew_aware_join
from tillsight.plans import loading, order_features, satisfaction
from tillsight.plans.delivery import delivery_baselines
from tillsight.plans.stages import Run
from tillsight.sources.store import Store
from tillsight.warehouse import open_warehouse


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    return set(
        re.findall(
            r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))
        )
    )


def test_skew_aware_join_shuffles_only_required_columns(table, plan_of):
    df = table([(1, "a"), (2, None), (3, "z")], "amount int, key string")
    joined_df = skew_aware_join(
        df,
        table([("a", "x"), (None, "y")], "key string, name string"),
        "key",
        how="left",
    )
    assert shuffled_columns(plan_of(joined_df)) == {"key", "amount", "name", "_key_bit"}
    assert set(joined_df.collect()) == {("a", 1, "x"), (None, 2, None), ("z", 3, None)}


def test_small_seller_dimension_join_does_not_shuffle_sales_lines(
    spark, odd, plan_of, monkeypatch, tmp_path
):
    written_tables = {}
    monkeypatch.setattr(
        Store, "write", lambda _, name, df: written_tables.setdefault(name, df)
    )
    monkeypatch.setattr(Store, "read", lambda _, name: written_tables[name])
    loading.write_star_tables(open_warehouse(spark, odd), Store(spark, tmp_path))
    assert not re.search(
        r"hashpartitioning\((?=[^)]*seller_id)(?=[^)]*_key_)",
        plan_of(written_tables["fact_sales"]),
    )


def test_profile_counts_missing_values_without_shuffling_full_rows(table, plan_of):
    rows = [("a", None), ("a", None), (None, "a"), ("", "b")]
    profile_df = quality.profile(table(rows, "first string, second string"), "pairs")
    assert not {"c0", "c1"} & shuffled_columns(plan_of(profile_df))
    assert profile_df.select(
        "row_count", "duplicate_rows", "missing_count"
    ).collect() == [(4, 1, 2), (4, 1, 2)]


def test_item_features_are_computed_once_for_delivery_and_review_datasets(
    spark, odd, monkeypatch, tmp_path
):
    calls = []
    original_item_features = orders.item_features
    monkeypatch.setattr(
        orders,
        "item_features",
        lambda *tables: calls.append(1) or original_item_features(*tables),
    )
    satisfaction.train_test_label_summary(spark, odd, str(tmp_path))
    assert len(calls) == 1

    monkeypatch.undo()
    warehouse = open_warehouse(spark, odd)
    standalone_dfs = order_features.delivered_orders(
        warehouse
    ), order_features.reviewed_orders(warehouse)
    for shared_df, standalone_df in zip(
        order_features.delivered_and_reviewed_orders(warehouse), standalone_dfs
    ):
        assert sorted(shared_df.toJSON().collect()) == sorted(
            standalone_df.toJSON().collect()
        )


def test_review_split_is_materialized_before_model_comparison(spark, odd, monkeypatch):
    def interrupt_run(run, *_):
        raise InterruptedError(set(run.finished_in))

    monkeypatch.setattr(Run, "all", interrupt_run)
    with pytest.raises(InterruptedError) as exc_info:
        satisfaction.review_model_comparison(spark, odd)
    assert "review_train_test" in exc_info.value.args[0]
