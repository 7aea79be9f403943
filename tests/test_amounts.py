"""End-to-end warehouse tests for very large and very small amounts, checked against hand-computed values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.markets import write_exports
from tests.support import column, collect_single_row
from tillsight.functions.money import multiply_amount
from tillsight.plans import loading, reports, tables


def write_amount_exports(output_dir, *price_freight_pairs):
    return write_exports(
        output_dir,
        {
            "raw_orders": [("o",)],
            "raw_order_items": [
                ("o", item_id, "p", None, *pair)
                for item_id, pair in enumerate(price_freight_pairs)
            ],
            "raw_payments": [("o", 1, "card", "1", "2e15")],
            "raw_reviews": [("r1", "o", 5), ("r2", "o", 4), ("r3", "o", 4)],
            "raw_products": [("p",)],
        },
    )


def test_fact_tables_preserve_all_finite_amounts(spark, tmp_path):
    source_dir = write_amount_exports(
        tmp_path,
        ("1e15", "0.25"),
        ("1e-10", None),
        ("1e308", "-5e307"),
        ("0.1", "0.2"),
        ("1e-300", "0"),
    )
    sales_df = tables.fact_sales(spark, source_dir).orderBy("order_item_id")
    assert column(sales_df, "price") == [1e15, 1e-10, 1e308, 0.1, 1e-300]
    assert column(sales_df, "total_item_value") == [
        1_000_000_000_000_000.25,
        1e-10,
        5e307,
        0.3,
        1e-300,
    ]
    assert (
        collect_single_row(tables.fact_payments(spark, source_dir))["payment_value"]
        == 2e15
    )
    assert set(
        column(loading.clean_raw_tables(spark, source_dir), "values_nulled")
    ) == {0}


def test_reports_aggregate_large_amounts(spark, tmp_path):
    source_dir = write_amount_exports(tmp_path, ("9e14", "1e22"), ("9e14", "0"))
    assert (
        collect_single_row(reports.report_category_reviews(spark, source_dir))[
            "total_sales"
        ]
        == 5.4e15
    )
    assert (
        collect_single_row(reports.report_sales_summary(spark, source_dir))[
            "average_order_value"
        ]
        == 1.8e15
    )
    assert (
        collect_single_row(reports.report_freight_share(spark, source_dir))[
            "average_freight_per_item"
        ]
        == 5e21
    )


def test_tiny_amount_affects_half_cent_rounding(spark, tmp_path):
    summary = collect_single_row(
        reports.report_sales_summary(
            spark, write_amount_exports(tmp_path, ("1.005", "1.005"), ("-1e-10", "0"))
        )
    )
    assert (summary["total_sales"], summary["total_freight"]) == (1.0, 1.01)


def test_multiply_amount_preserves_decimal_scale(table):
    df = table(
        [(Decimal("-123456789012345.000000000001"), 1_000_003)],
        "amount decimal(38,12), count bigint",
    )
    product = df.select(multiply_amount(col("amount"), col("count"))).first()[0]
    assert product == Decimal("-123457159382712037035.000001000003")


def test_total_raises_on_decimal_overflow(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="too large for an exact total"):
        reports.report_sales_summary(
            spark, write_amount_exports(tmp_path, ("1e30", "0"))
        ).collect()
