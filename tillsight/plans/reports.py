"""The twenty business reports, plus fast approximate monthly KPIs for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import reports
from tillsight.operators.star import LINE_IDS
from tillsight.warehouse import open_warehouse


def report_sales_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return total sales, freight, line and order counts, and average order value."""
    return reports.sales_summary(open_warehouse(spark, source).order_totals)


def report_executive_kpi(spark: SparkSession, source: str) -> DataFrame:
    """Return the KPIs for the executive dashboard."""
    warehouse = open_warehouse(spark, source)
    return reports.executive_kpi(
        warehouse.with_known_ids(warehouse.order_totals, "customer_id")
    )


def report_freight_share(spark: SparkSession, source: str) -> DataFrame:
    """Return freight as a share of sales and per order line."""
    return reports.freight_share(open_warehouse(spark, source).order_totals)


def report_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales, freight, line count and order count by month."""
    return reports.monthly_sales(open_warehouse(spark, source).order_totals)


def report_monthly_order_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return order count, line count, sales and average order value by month."""
    return reports.monthly_order_kpis(open_warehouse(spark, source).order_totals)


def report_yearly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return annual sales with year-over-year growth."""
    return reports.yearly_growth(open_warehouse(spark, source).order_totals)


def report_top_products(spark: SparkSession, source: str) -> DataFrame:
    """The ten products with the highest sales."""
    warehouse = open_warehouse(spark, source)
    return reports.top_products(warehouse.lines, warehouse.products)


def report_top_categories(spark: SparkSession, source: str) -> DataFrame:
    """The ten categories with the highest sales."""
    warehouse = open_warehouse(spark, source)
    return reports.top_categories(warehouse.lines, warehouse.products)


def report_top_sellers(spark: SparkSession, source: str) -> DataFrame:
    """The ten sellers with the highest sales."""
    warehouse = open_warehouse(spark, source)
    return reports.top_sellers(warehouse.lines, warehouse.sellers)


def report_category_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Return review count and mean score for the top ten reviewed categories by sales."""
    warehouse = open_warehouse(spark, source)
    return reports.category_reviews(
        warehouse.lines, warehouse.products, warehouse.reviews
    )


def report_top_customers(spark: SparkSession, source: str) -> DataFrame:
    """The ten persons, per address, with the highest sales."""
    warehouse = open_warehouse(spark, source)
    return reports.top_customers(warehouse.order_totals, warehouse.customers)


def report_state_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales by customer state."""
    warehouse = open_warehouse(spark, source)
    return reports.state_sales(warehouse.order_totals, warehouse.customers)


def report_top_cities(spark: SparkSession, source: str) -> DataFrame:
    """The ten customer cities with the highest sales."""
    warehouse = open_warehouse(spark, source)
    return reports.top_cities(warehouse.order_totals, warehouse.customers)


def report_repeat_customers(spark: SparkSession, source: str) -> DataFrame:
    """Compare one-time and repeat customers."""
    warehouse = open_warehouse(spark, source)
    return reports.repeat_customers(warehouse.order_totals, warehouse.customers)


def report_payment_types(spark: SparkSession, source: str) -> DataFrame:
    """Return payment volume, value and installments by payment type."""
    return reports.payment_types(open_warehouse(spark, source).payments)


def report_payment_orders(spark: SparkSession, source: str) -> DataFrame:
    """Compare distinct order counts and payment record counts by payment type."""
    return reports.payment_orders(open_warehouse(spark, source).payments)


def report_delivery_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean, minimum and maximum delivery time."""
    return reports.delivery_performance(open_warehouse(spark, source).orders)


def report_order_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of orders by status."""
    return reports.order_status(open_warehouse(spark, source).orders)


def report_review_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and share of reviews by score."""
    return reports.review_scores(open_warehouse(spark, source).reviews)


def report_customer_satisfaction(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean review score and the share of positive reviews."""
    return reports.customer_satisfaction(open_warehouse(spark, source).reviews)


def approx_monthly_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate distinct counts of orders, customers, products and sellers by month."""
    warehouse = open_warehouse(spark, source)
    return reports.approximate_monthly_kpis(
        warehouse.with_known_ids(warehouse.lines, *LINE_IDS)
    )
