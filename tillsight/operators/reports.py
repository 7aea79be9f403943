"""Business reports on sales, customers, payments, delivery and reviews. Amounts are rounded to cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lag,
    lit,
    trunc,
    when,
    xxhash64,
    year,
)

from tillsight.functions.dates import SECONDS_PER_DAY, month_columns, seconds_between
from tillsight.functions.money import (
    decimal_sum,
    multiply_amount,
    round_to_cents,
    rounded_mean,
    rounded_percentage,
    rounded_ratio,
)
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.numbering import top_rows
from tillsight.operators.sales import amount_totals, order_totals, volume_totals
from tillsight.operators.star import CATEGORY_COLUMN, coalesce_unknown

TOP_COUNT = 10
MIN_POSITIVE_SCORE = 4
# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error below 1%.
HLL_LG_CONFIG_K = 14

MONTH_COLUMNS = ["year", "month", "month_name"]
AMOUNT_COLUMNS = ["total_sales", "total_freight"]


def _sales_measures() -> list[Column]:
    """Build aggregate expressions over order totals. Each report selects those it needs and Spark prunes the rest."""
    amounts = [
        round_to_cents(total).alias(name) for name, total in amount_totals().items()
    ]
    return [
        *amounts,
        *volume_totals(),
        rounded_ratio(F.sum("sales"), count("*")).alias("average_order_value"),
    ]


def _aggregate_sales(totals: DataFrame, *keys: Column | str) -> DataFrame:
    return totals.groupBy(*keys).agg(*_sales_measures())


def _aggregate_by_month(df: DataFrame, *measures: Column) -> DataFrame:
    by_month = df.filter(col("order_date").isNotNull()).groupBy(
        trunc("order_date", "month").alias("date")
    )
    return by_month.agg(*measures).withColumns(month_columns("date")).orderBy("date")


def _top_by_sales(df: DataFrame, limit: int, *tie_breakers: str) -> DataFrame:
    sort_order = [desc_nulls_last("total_sales"), *map(asc_nulls_last, tie_breakers)]
    return top_rows(df, limit, "sales_rank", *sort_order)


def _with_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    return skew_aware_join(
        lines, products.select("product_id", CATEGORY_COLUMN), "product_id"
    )


def _shares(
    df: DataFrame, column: str, count_column: str, percentage_column: str
) -> DataFrame:
    counts = df.groupBy(column).agg(count("*").alias(count_column))
    total = counts.agg(F.sum(count_column)).scalar()
    return counts.withColumn(
        percentage_column, rounded_percentage(col(count_column), total)
    )


def _estimate_distinct(column: str) -> Column:
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_LG_CONFIG_K)
    # Union the sketch with itself: only a merged sketch estimates from its registers alone, independent of row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def sales_summary(totals: DataFrame) -> DataFrame:
    """Return one row with sales, freight, line and order counts, and average order value."""
    return _aggregate_sales(totals)


def executive_kpi(totals: DataFrame) -> DataFrame:
    """Return one row of headline KPIs. Active customers are counted by ID, which must be null for unknown customers."""
    metrics = totals.agg(
        *_sales_measures(), count_distinct("customer_id").alias("active_customers")
    )
    return metrics.select(
        *AMOUNT_COLUMNS,
        "total_items",
        "total_orders",
        "active_customers",
        "average_order_value",
    )


def freight_share(totals: DataFrame) -> DataFrame:
    """Return one row with freight as a percentage of sales and average freight per order line."""
    freight = F.sum("freight")
    metrics = totals.agg(
        *_sales_measures(),
        rounded_percentage(freight, F.sum("sales")).alias(
            "freight_percentage_of_sales"
        ),
        rounded_ratio(freight, F.sum("freighted_items")).alias(
            "average_freight_per_item"
        ),
    )
    return metrics.select(
        *AMOUNT_COLUMNS,
        "freight_percentage_of_sales",
        "average_freight_per_item",
        "total_items",
    )


def monthly_sales(totals: DataFrame) -> DataFrame:
    """Return sales, freight, and line and order counts for each month with order lines."""
    monthly_metrics = _aggregate_by_month(totals, *_sales_measures())
    return monthly_metrics.select(
        *MONTH_COLUMNS,
        *AMOUNT_COLUMNS,
        "total_item_value",
        "total_items",
        "total_orders",
    )


def monthly_order_kpis(totals: DataFrame) -> DataFrame:
    """Return order and line counts, sales and average order value for each month with order lines."""
    monthly_metrics = _aggregate_by_month(totals, *_sales_measures())
    return monthly_metrics.select(
        *MONTH_COLUMNS,
        "total_orders",
        "total_items",
        "total_sales",
        "average_order_value",
    )


def approximate_monthly_kpis(lines: DataFrame) -> DataFrame:
    """Return monthly line counts and approximate distinct counts of orders, customers, products and sellers."""
    id_columns = {
        f"approx_{entity}s": f"{entity}_id"
        for entity in ("order", "customer", "product", "seller")
    }
    estimates = (
        _estimate_distinct(column).alias(name) for name, column in id_columns.items()
    )
    return _aggregate_by_month(
        lines, count("*").alias("total_items"), *estimates
    ).select("year", "month", "total_items", *id_columns)


def yearly_growth(totals: DataFrame) -> DataFrame:
    """Return sales per year, with growth relative to the most recent prior year with order lines."""
    by_year = totals.filter(col("order_date").isNotNull()).groupBy(
        year("order_date").alias("year")
    )
    sales = col("sales")
    previous_sales = lag("sales").over(Window.orderBy("year"))
    return by_year.agg(
        F.round(F.sum("sales"), 2).alias("sales"), *volume_totals()
    ).select(
        "year",
        sales.cast("double").alias("total_sales"),
        "total_orders",
        "total_items",
        previous_sales.cast("double").alias("previous_year_sales"),
        rounded_percentage(sales - previous_sales, previous_sales).alias(
            "sales_growth_percentage"
        ),
    )


def top_products(
    lines: DataFrame, products: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """The known products with the highest sales."""
    sales = _aggregate_sales(order_totals(lines, "product_id"), "product_id").join(
        products, "product_id"
    )
    category = col(CATEGORY_COLUMN).alias("product_category")
    product_sales = sales.select(
        "product_id", category, *AMOUNT_COLUMNS, "total_items", "total_orders"
    )
    return _top_by_sales(product_sales, limit, "product_id")


def top_sellers(
    lines: DataFrame, sellers: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """The known sellers with the highest sales. A shared order counts for each with their own lines."""
    sales = _aggregate_sales(order_totals(lines, "seller_id"), "seller_id").drop(
        "total_item_value"
    )
    seller_sales = sellers.select("seller_id", "seller_city", "seller_state").join(
        sales, "seller_id"
    )
    return _top_by_sales(seller_sales, limit, "seller_id")


def _sales_by_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _aggregate_sales(
        order_totals(_with_category(lines, products), CATEGORY_COLUMN), CATEGORY_COLUMN
    ).drop("total_item_value")


def _fill_missing_category(df: DataFrame) -> DataFrame:
    """Label the null category. Apply this last so it is not merged with a real category that has the same label."""
    return df.withColumn(
        CATEGORY_COLUMN, coalesce_unknown(CATEGORY_COLUMN)
    ).withColumnRenamed(CATEGORY_COLUMN, "product_category")


def category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales, freight, and line and order counts per category."""
    return _fill_missing_category(
        _sales_by_category(lines, products).drop("average_order_value")
    )


def top_categories(
    lines: DataFrame, products: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """The categories with the highest sales."""
    return _fill_missing_category(
        _top_by_sales(_sales_by_category(lines, products), limit, CATEGORY_COLUMN)
    )


def category_reviews(
    lines: DataFrame, products: DataFrame, reviews: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """Return review count and mean score for the best-selling categories that have reviews.

    Each line counts once per review of its order, or once if the order has no reviews. Lines are weighted
    by their order's review counts instead of being joined to individual reviews.
    """
    review_stats = reviews.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count("review_score").alias("scores"),
        F.sum("review_score").alias("points"),
    )
    totals = order_totals(_with_category(lines, products), CATEGORY_COLUMN)
    totals_with_reviews = skew_aware_join(totals, review_stats, "order_id", how="left")
    weight = coalesce("reviews", lit(1))
    item_count = col("items")
    category_stats = totals_with_reviews.groupBy(CATEGORY_COLUMN).agg(
        F.sum(item_count * col("reviews")).alias("total_reviews"),
        rounded_ratio(
            F.sum(item_count * col("points")), F.sum(item_count * col("scores"))
        ).alias("average_review_score"),
        round_to_cents(F.sum(multiply_amount(col("sales"), weight))).alias(
            "total_sales"
        ),
    )
    return _fill_missing_category(
        _top_by_sales(
            category_stats.filter(col("total_reviews") > 0), limit, CATEGORY_COLUMN
        )
    )


def _sales_by_customer(
    totals: DataFrame, customers: DataFrame, **keys: str
) -> DataFrame:
    group_columns = [col(column).alias(name) for name, column in keys.items()]
    sales = _aggregate_sales(
        skew_aware_join(totals, customers, "customer_id"), *group_columns
    )
    return sales.select(
        *keys, *AMOUNT_COLUMNS, "total_orders", "total_items", "average_order_value"
    )


def top_customers(
    totals: DataFrame, customers: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """The persons with the highest sales. A person with two addresses counts as two."""
    keys = {
        column: column
        for column in ("customer_unique_id", "customer_city", "customer_state")
    }
    return _top_by_sales(_sales_by_customer(totals, customers, **keys), limit, *keys)


def top_cities(
    totals: DataFrame, customers: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """The customer cities with the highest sales. Namesakes in different states stay apart."""
    city_sales = _sales_by_customer(
        totals, customers, city="customer_city", state="customer_state"
    )
    return _top_by_sales(city_sales.drop("average_order_value"), limit, "city", "state")


def state_sales(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales, freight, order and line counts, and average order value per customer state."""
    return _sales_by_customer(totals, customers, state="customer_state").orderBy(
        desc("total_sales")
    )


def repeat_customers(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer counts and sales for one-time and repeat customers."""
    customer_totals = (
        skew_aware_join(totals, customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(count("*").alias("orders"), F.round(F.sum("sales"), 2).alias("sales"))
    )
    customer_type = when(col("orders") == 1, "One-time Customer").otherwise(
        "Repeat Customer"
    )
    segments = customer_totals.groupBy(customer_type.alias("customer_type")).agg(
        count("*").alias("total_customers"),
        round_to_cents(F.sum("sales")).alias("total_sales"),
        rounded_ratio(F.sum("sales"), count("sales")).alias("average_customer_sales"),
    )
    return segments.orderBy(desc("total_sales"))


def _payment_measures() -> list[Column]:
    return [
        round_to_cents(decimal_sum("payment_value")).alias("total_payment_value"),
        rounded_mean("payment_value").alias("average_payment_value"),
        rounded_mean("payment_installments").alias("average_installments"),
    ]


def _by_payment_type(payments: DataFrame, *measures: Column) -> DataFrame:
    return (
        payments.groupBy("payment_type")
        .agg(*measures)
        .orderBy(desc("total_payment_value"))
    )


def payment_types(payments: DataFrame) -> DataFrame:
    """Return transaction count, payment value and installment statistics per payment type."""
    return _by_payment_type(
        payments,
        count("*").alias("total_transactions"),
        *_payment_measures(),
        F.max("payment_installments").alias("max_installments"),
    )


def payment_orders(payments: DataFrame) -> DataFrame:
    """Compare distinct order counts with payment record counts per payment type."""
    return _by_payment_type(
        payments,
        count_distinct("order_id").alias("total_orders"),
        count("*").alias("total_payment_records"),
        *_payment_measures(),
    )


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Return one row with the mean, minimum and maximum delivery time, ignoring orders without one."""
    delivery_seconds = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return orders.agg(
        rounded_ratio(
            F.sum(delivery_seconds), count(delivery_seconds) * SECONDS_PER_DAY
        ).alias("average_delivery_days"),
        F.min("delivery_days").alias("minimum_delivery_days"),
        F.max("delivery_days").alias("maximum_delivery_days"),
        count("delivery_days").alias("delivered_orders"),
    )


def order_status(orders: DataFrame) -> DataFrame:
    """Return the count and percentage of orders per status."""
    return _shares(
        orders, "order_status", "total_orders", "percentage_of_orders"
    ).orderBy(desc("total_orders"))


def review_scores(reviews: DataFrame) -> DataFrame:
    """Return the count and percentage of reviews per score."""
    return _shares(
        reviews, "review_score", "total_reviews", "percentage_of_reviews"
    ).orderBy("review_score")


def customer_satisfaction(reviews: DataFrame) -> DataFrame:
    """Return one row with the mean review score and the percentage of positive reviews."""
    positive_count = count_if(col("review_score") >= MIN_POSITIVE_SCORE)
    return reviews.agg(
        rounded_ratio(F.sum("review_score"), count("review_score")).alias(
            "average_review_score"
        ),
        count("*").alias("total_reviews"),
        positive_count.alias("positive_reviews"),
        rounded_percentage(positive_count, count("*")).alias(
            "positive_review_percentage"
        ),
    )
