"""Order-level feature tables used by the delivery and review modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import orders
from tillsight.sources.scratch import materialize
from tillsight.sources.store import COMPRESSION
from tillsight.warehouse import Warehouse, open_warehouse


def _get_line_source_tables(warehouse: Warehouse) -> tuple[DataFrame, ...]:
    return (
        warehouse.items,
        warehouse.orders,
        warehouse.customers,
        warehouse.products,
        warehouse.sellers,
    )


def _build_order_features(warehouse: Warehouse, *order_columns: str) -> DataFrame:
    features = orders.item_features(*_get_line_source_tables(warehouse), order_columns)
    return orders.with_payments(
        orders.with_review_score(features, warehouse.reviews), warehouse.payments
    )


def delivered_orders(warehouse: Warehouse) -> DataFrame:
    """Return delivered orders with features and labels, before imputation."""
    items, all_orders, *dimensions = _get_line_source_tables(warehouse)
    delivered = orders.filter_delivered(all_orders)
    features = orders.item_features(
        items, delivered, *dimensions, orders.DELIVERY_OUTCOME_COLUMNS, with_texts=False
    )
    return orders.delivered_orders(orders.with_payments(features, warehouse.payments))


def reviewed_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders that have a review score, with features, before imputation."""
    return orders.reviewed_orders(_build_order_features(warehouse))


def delivered_and_reviewed_orders(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Derive both datasets from one materialized table, so order lines are joined and aggregated only once."""
    features = materialize(
        _build_order_features(warehouse, *orders.DELIVERY_OUTCOME_COLUMNS), COMPRESSION
    )
    return orders.delivered_orders(features), orders.reviewed_orders(features)


def undelivered_orders(warehouse: Warehouse) -> DataFrame:
    """Return orders with no delivery date, regardless of status, with all features, before imputation."""
    items, all_orders, *dimensions = _get_line_source_tables(warehouse)
    undelivered = all_orders.filter("order_delivered_customer_date IS NULL")
    return orders.with_payments(
        orders.item_features(items, undelivered, *dimensions, ["order_status"]),
        warehouse.payments,
    )


def order_item_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate lines per order, with the customer, seller and product attributes known at purchase time."""
    return orders.item_features(*_get_line_source_tables(open_warehouse(spark, source)))


def order_payment_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments per order, including the payment types used."""
    return orders.payment_features(open_warehouse(spark, source).payments)
