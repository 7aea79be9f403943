"""Order lines and order totals, the two grains that sales metrics are built from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when, zeroifnull

from tillsight.functions.money import add_amounts, decimal_sum
from tillsight.operators.joins import skew_aware_join

ORDER_CONTEXT_COLUMNS = ["customer_id", "order_date"]


def sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join items to orders of any status, adding the customer ID and order date."""
    return skew_aware_join(
        items, orders.select("order_id", *ORDER_CONTEXT_COLUMNS), "order_id"
    )


def order_totals(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate order lines into exact totals, grouped by order and any additional columns.

    Reports roll up these rows, so they can count orders without a distinct count.
    """
    return lines.groupBy("order_id", *group_columns).agg(
        decimal_sum("price").alias("sales"),
        decimal_sum("freight_value").alias("freight"),
        count("*").alias("items"),
        count("freight_value").alias("freighted_items"),
    )


def amount_totals() -> dict[str, Column]:
    """Build aggregate expressions over order totals for exact sales, freight and their sum."""
    sales, freight = F.sum("sales"), F.sum("freight")
    total_item_value = when(count("*") > 0, add_amounts(sales, freight))
    return {
        "total_sales": sales,
        "total_freight": freight,
        "total_item_value": total_item_value,
    }


def volume_totals() -> list[Column]:
    """Build aggregate expressions over order totals for line and order counts."""
    return [
        zeroifnull(F.sum("items")).alias("total_items"),
        count("*").alias("total_orders"),
    ]
