"""Tests that query plans minimize the number and width of shuffles of order lines, the largest table."""

from __future__ import annotations

import re

import pytest

from tests.markets import generate_edge_case_exports, write_exports
from tillsight.operators import orders, star
from tillsight.plans import order_features, tables
from tillsight.warehouse import open_warehouse


@pytest.fixture
def shuffles_of(configure, capsys):
    """Disable automatic broadcast joins and return a function listing the input columns of each shuffle in a plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    return get_shuffle_columns


def test_fact_sales_has_one_shuffle_with_all_id_columns(spark, odd, shuffles_of):
    id_columns = {"order_id", "customer_id", "product_id", "seller_id"}
    assert (
        sum(
            id_columns <= columns
            for columns in shuffles_of(tables.fact_sales(spark, odd))
        )
        == 1
    )


def test_order_features_are_not_shuffled_after_joining_lines_to_orders(
    spark, odd, shuffles_of
):
    shuffles = shuffles_of(order_features.order_item_features(spark, odd))
    assert sum({"order_id", "customer_state"} <= columns for columns in shuffles) == 1


def test_order_without_valid_amounts_has_zero_totals(spark, tmp_path):
    exports = generate_edge_case_exports()
    exports["raw_order_items"] = [row[:4] for row in exports["raw_order_items"]]
    features_df = order_features.order_item_features(
        spark, write_exports(tmp_path, exports)
    )
    assert set(
        features_df.select("total_price", "total_freight", "freight_ratio").collect()
    ) == {(0, 0, 0)}


def test_anomaly_features_count_distinct_ids_without_expand(spark, odd, capsys):
    warehouse = open_warehouse(spark, odd)
    orders.anomaly_dataset(
        warehouse.items, warehouse.orders, warehouse.payments
    ).explain()
    assert "Expand" not in capsys.readouterr().out


def test_countable_lines_preserve_known_id_counts_without_shuffling_extra_id_columns(
    spark, odd, shuffles_of
):
    warehouse = open_warehouse(spark, odd)
    lines_df = warehouse.countable_lines()
    expected_df = warehouse.with_known_ids(warehouse.lines, "product_id", "seller_id")
    count_exprs = "count(*)", "count(DISTINCT product_id)", "count(DISTINCT seller_id)"
    assert (
        lines_df.selectExpr(*count_exprs).first()
        == expected_df.selectExpr(*count_exprs).first()
    )
    assert not any(
        {"customer_id", "product_id"} <= columns for columns in shuffles_of(lines_df)
    )


def test_delivered_orders_skip_first_seller_aggregation(spark, odd, capsys):
    order_features.delivered_orders(open_warehouse(spark, odd)).explain()
    assert "min_by" not in capsys.readouterr().out


def test_fact_sales_joins_unique_products_once_and_preserves_keys(
    spark, odd, shuffles_of
):
    warehouse = open_warehouse(spark, odd)
    input_dfs = (
        warehouse.items,
        warehouse.orders,
        *map(warehouse.star_table, star.SALES_DIMENSIONS),
    )
    materialized_dfs = list(map(warehouse.reusable, input_dfs))
    assert star.has_unique_ids(materialized_dfs[3], "dim_product")
    assert not star.has_unique_ids(
        materialized_dfs[3].union(materialized_dfs[3].limit(1)), "dim_product"
    )
    fact_df = star.fact_sales(*materialized_dfs, unique_ids=True)
    assert all(
        "price" in columns
        for columns in shuffles_of(fact_df)
        if {"order_id", "product_id"} <= columns
    )
    assert sorted(fact_df.collect()) == sorted(
        star.fact_sales(*materialized_dfs).collect()
    )
