"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillsight.operators import timeseries
from tillsight.operators.joins import skew_aware_join
from tillsight.plans import order_features, reports, tables
from tillsight.plans.loading import ensure_star_schema
from tillsight.plans.stages import Run
from tillsight.session import enable_skew_splitting
from tillsight.streaming.ledger import MONTH_COLUMN, Ledger
from tillsight.warehouse import open_warehouse


@pytest.fixture(autouse=True)
def large_tables(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_skew_aware_join_splits_skewed_partition_unlike_plain_join(
    spark, configure, plan_of
):
    enable_skew_splitting(spark)
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    fact_df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1_000).otherwise(0)
    )
    dim_df = spark.range(2_000).select((col("id") % 1_000).alias("key")).distinct()
    skew_flags = []
    for joined_df in (
        skew_aware_join(fact_df, dim_df, "key"),
        fact_df.join(dim_df, "key"),
    ):
        total_df = joined_df.agg(F.sum("id"))
        assert total_df.collect()[0][0] == sum(range(90_000))
        skew_flags.append("skew=true" in plan_of(total_df))
    assert skew_flags == [True, False]


def test_report_scan_prunes_unused_columns(spark, odd, plan_of):
    plan = plan_of(reports.report_yearly_growth(spark, odd), "formatted")
    assert scanned_columns(plan) == {
        "order_id",
        "order_item_id",
        "price",
        "order_purchase_timestamp",
    }


def test_order_totals_join_orders_without_extra_shuffle(spark, odd, plan_of):
    assert (
        plan_of(reports.report_sales_summary(spark, odd)).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def seller_anomalies(spark, source):
    warehouse = open_warehouse(spark, source)
    return timeseries.detect_sales_anomalies(
        timeseries.seller_series(warehouse.lines, warehouse.sellers), ["seller_id"]
    )


@pytest.mark.parametrize("job", [order_features.order_item_features, seller_anomalies])
def test_row_level_jobs_avoid_single_partition_and_broadcast(spark, odd, plan_of, job):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python", plan_of(job(spark, odd))
    )


def test_order_features_avoid_expand_and_sort_aggregate(spark, odd, plan_of):
    plan = plan_of(
        order_features.order_item_features(
            spark, ensure_star_schema(spark, odd, Run(spark)).folder
        )
    )
    assert not re.search(r"Expand|SortAggregate\(key=\[order_id", plan)


def test_sales_line_join_is_materialized_before_key_assignment(spark, odd):
    assert not any(
        re.search("raw_order", path)
        for path in tables.fact_sales(spark, odd).inputFiles()
    )


def test_small_batch_does_not_shuffle_stored_keys(spark, tmp_path, plan_of):
    history, batch = (
        spark.range(*bounds).withColumn(MONTH_COLUMN, lit(202301))
        for bounds in ((0, 1_000), (998, 1_002))
    )
    ledger = Ledger(spark, str(tmp_path), history.schema)
    ledger.add(0, history)
    unseen_df = ledger.unseen(batch, ["id"], 1)
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi(.*\n(?!.*Exchange))*.*FileScan",
        plan_of(unseen_df),
    )
    assert sorted(row.id for row in unseen_df.collect()) == [1_000, 1_001]


def test_surrogate_keys_shuffle_only_slice_totals_to_single_partition(
    spark, odd, plan_of
):
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n\W*(.*)", plan_of(tables.fact_sales(spark, odd))
    )
    assert len(exchange_inputs) == 4
    assert all(
        node.startswith("HashAggregate(keys=[_slice") for node in exchange_inputs
    )
