"""Order-level feature tables for the delivery, review and anomaly models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    lit,
    min_by,
    mode,
    month,
    sort_array,
    weekday,
    when,
    year,
    zeroifnull,
)

from tillsight.functions.dates import days_between, utc_date, utc_hour
from tillsight.functions.money import add_amounts, decimal_sum, mean_amount
from tillsight.functions.numbers import ratio_if_positive
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.preprocessing import fill_numeric_nulls
from tillsight.operators.quantiles import exact_medians
from tillsight.operators.star import CATEGORY_COLUMN, coalesce_unknown

BASKET_TOTAL_COLUMNS = [
    "item_count",
    "unique_products",
    "unique_sellers",
    "total_price",
    "total_freight",
    "total_order_value",
]
BASKET_MEASURES = [*BASKET_TOTAL_COLUMNS, "average_price", "average_freight"]
PARCEL_MEASURES = [
    "average_product_photos",
    "average_product_weight_g",
    "max_product_weight_g",
    "average_product_volume_cm3",
]
LISTING_MEASURES = ["average_product_name_length", "average_product_description_length"]
PURCHASE_CALENDAR = [
    "purchase_year",
    "purchase_month",
    "purchase_dayofweek",
    "purchase_hour",
]
PAYMENT_MEASURES = ["payment_count", "total_payment_value", "max_installments"]
ITEM_MEASURES = [
    *BASKET_MEASURES,
    *PARCEL_MEASURES,
    "same_state_ratio",
    "estimated_delivery_days",
    "freight_ratio",
    *PURCHASE_CALENDAR,
]
# These features are never null, so they need no median for imputation.
NON_NULL_FEATURES = {
    *BASKET_TOTAL_COLUMNS,
    *PURCHASE_CALENDAR,
    "same_state_ratio",
    "freight_ratio",
}

DELIVERY_FEATURES = [*ITEM_MEASURES, *PAYMENT_MEASURES]
DELIVERY_CATEGORIES = ["customer_state"]
DELIVERY_OUTCOME_COLUMNS = [
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days",
]
REVIEW_FEATURES = [
    *ITEM_MEASURES,
    *LISTING_MEASURES,
    *PAYMENT_MEASURES,
    "average_installments",
    "payment_to_order_ratio",
]
REVIEW_CATEGORIES = [
    "customer_state",
    "seller_state",
    "product_category",
    "payment_types",
]
REVIEW_SCORES = [1, 2, 3, 4, 5]


def _with_id_ranks(lines: DataFrame) -> DataFrame:
    """Dense-rank product and seller IDs within each order, so the maximum rank equals the distinct count.

    Distinct counts on two columns would triple the order lines and hold them all in hash tables.
    """
    for name in ("product_id", "seller_id"):
        rank = dense_rank().over(
            Window.partitionBy("order_id").orderBy(asc_nulls_last(name))
        )
        lines = lines.withColumn(
            f"{name}_rank",
            when(col(name).isNotNull(), rank).otherwise(0).cast("bigint"),
        )
    return lines


def _basket_measures() -> list[Column]:
    """Return order-level aggregates over the order lines produced by ``_with_id_ranks``."""
    total_price = decimal_sum("price")
    total_freight = decimal_sum("freight_value")
    return [
        count("*").alias("item_count"),
        F.max("product_id_rank").alias("unique_products"),
        F.max("seller_id_rank").alias("unique_sellers"),
        total_price.cast("double").alias("total_price"),
        total_freight.cast("double").alias("total_freight"),
        add_amounts(total_price, total_freight)
        .cast("double")
        .alias("total_order_value"),
        mean_amount("price").alias("average_price"),
        mean_amount("freight_value").alias("average_freight"),
    ]


def _purchase_calendar(timestamp_col: str) -> dict[str, Column]:
    date = utc_date(timestamp_col)
    return dict(
        zip(
            PURCHASE_CALENDAR,
            (year(date), month(date), weekday(date), utc_hour(timestamp_col)),
        )
    )


def _first_by_position(column: str) -> Column:
    """Return the first non-null value of ``column`` within each order, by ``order_item_id``."""
    position = when(col(column).isNotNull(), col("order_item_id"))
    return min_by(column, position).over(Window.partitionBy("order_id"))


def _enrich_order_lines(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Join seller and product attributes. Items with no matching seller are dropped; orphan product IDs become null."""
    volume = (
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm")
    )
    product_lookup_df = products.withColumns(
        {"is_known": lit(True), "product_volume_cm3": volume}
    )
    with_seller_df = skew_aware_join(
        items, sellers.select("seller_id", "seller_state"), "seller_id"
    )
    enriched_df = skew_aware_join(
        with_seller_df, product_lookup_df, "product_id", how="left"
    )
    return enriched_df.withColumn(
        "product_id", when(col("is_known"), col("product_id"))
    )


def _product_measures() -> list[Column]:
    return [
        avg("product_photos_qty").alias("average_product_photos"),
        avg("product_weight_g").alias("average_product_weight_g"),
        F.max("product_weight_g").alias("max_product_weight_g"),
        avg("product_volume_cm3").alias("average_product_volume_cm3"),
        avg("product_name_length").alias("average_product_name_length"),
        avg("product_description_length").alias("average_product_description_length"),
    ]


def item_features(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    order_columns: Sequence[str] = (),
    with_texts: bool = True,
) -> DataFrame:
    """Aggregate order lines into features available at purchase time, followed by any extra ``order_columns``.

    Only lines with a purchase timestamp and a matching customer and seller are included. Seller state and
    category are grouping keys, so Spark can prune their window expressions, and an unused join with
    products, only when ``with_texts=False`` sets them to null.
    """
    context_cols = [
        "customer_id",
        "purchase_timestamp",
        "customer_state",
        "estimated_delivery_days",
        *order_columns,
    ]
    valid_orders_df = orders.filter(
        col("order_purchase_timestamp").isNotNull()
    ).withColumns(
        {
            "purchase_timestamp": col("order_purchase_timestamp"),
            "estimated_delivery_days": days_between(
                "order_purchase_timestamp", "order_estimated_delivery_date"
            ),
        }
    )
    with_state_df = skew_aware_join(
        valid_orders_df,
        customers.select("customer_id", "customer_state"),
        "customer_id",
    )
    # This join partitions the lines by order_id, so the steps below need no further shuffle.
    lines = _enrich_order_lines(items, products, sellers).join(
        with_state_df.select("order_id", *context_cols), "order_id"
    )
    text_cols = {
        "seller_state": _first_by_position("seller_state"),
        "product_category": _first_by_position(CATEGORY_COLUMN),
    }
    if not with_texts:
        text_cols = dict.fromkeys(text_cols, lit(None).cast("string"))
    lines = lines.withColumn(
        "is_local", col("seller_state") == col("customer_state")
    ).withColumns(text_cols)
    summary_df = (
        _with_id_ranks(lines)
        .groupBy("order_id", *context_cols, *text_cols)
        .agg(
            *_basket_measures(),
            *_product_measures(),
            (count_if("is_local") / count("*")).alias("same_state_ratio"),
        )
    )
    base_cols = [
        "order_id",
        "customer_id",
        "purchase_timestamp",
        "customer_state",
        "seller_state",
        "product_category",
    ]
    return (
        summary_df.withColumns(
            {name: zeroifnull(name) for name in ("total_price", "total_freight")}
        )
        .withColumn("freight_ratio", ratio_if_positive("total_freight", "total_price"))
        .withColumns(_purchase_calendar("purchase_timestamp"))
        .select(*base_cols, *ITEM_MEASURES, *LISTING_MEASURES, *order_columns)
    )


def payment_features(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: count, total value, installments and sorted distinct payment types."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        decimal_sum("payment_value").cast("double").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        avg("payment_installments").alias("average_installments"),
        array_join(sort_array(collect_set("payment_type")), "|").alias("payment_types"),
    )


def with_payments(features: DataFrame, payments: DataFrame) -> DataFrame:
    """Left-join ``payment_features`` onto ``item_features`` and add the ratio of payments to order value."""
    joined_df = features.join(payment_features(payments), "order_id", "left")
    return joined_df.withColumn(
        "payment_to_order_ratio",
        ratio_if_positive("total_payment_value", "total_order_value"),
    )


def feature_medians(
    orders: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Compute the exact median of each nullable feature over materialized orders."""
    return exact_medians(
        orders, [feature for feature in features if feature not in NON_NULL_FEATURES]
    )


def impute_missing(
    orders: DataFrame,
    medians: Mapping[str, float | None],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Impute missing numeric features with their median and missing categorical values with a placeholder."""
    return fill_numeric_nulls(orders, medians).withColumns(
        {name: coalesce_unknown(name) for name in categorical_cols}
    )


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return orders that were delivered to the customer, regardless of order status."""
    return orders.filter(col("delivery_days") >= 0)


def delivered_orders(features: DataFrame) -> DataFrame:
    """Select the features, duration and late flag of delivered orders.

    Expects ``with_payments`` output that includes ``DELIVERY_OUTCOME_COLUMNS``.
    """
    delivered_date = col("order_delivered_customer_date")
    estimated_date = col("order_estimated_delivery_date")
    return filter_delivered(features).select(
        "order_id",
        "customer_id",
        "purchase_timestamp",
        delivered_date.alias("delivered_date"),
        estimated_date.alias("estimated_delivery_date"),
        *DELIVERY_CATEGORIES,
        *DELIVERY_FEATURES,
        "delivery_days",
        when(delivered_date > estimated_date, 1)
        .otherwise(0)
        .alias("late_delivery_flag"),
    )


def with_review_score(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each order's most frequent review score (the lowest on a tie), or null if it has none."""
    scored_reviews_df = reviews.filter(col("review_score").isNotNull())
    scores_df = scored_reviews_df.groupBy("order_id").agg(
        mode("review_score", deterministic=True).alias("review_score")
    )
    return features.join(scores_df, "order_id", "left")


def reviewed_orders(features: DataFrame) -> DataFrame:
    """Select the features and score of reviewed orders from ``with_payments`` and ``with_review_score`` output.

    Features exclude post-purchase information to avoid data leakage.
    """
    columns = [
        "order_id",
        "customer_id",
        "purchase_timestamp",
        *REVIEW_CATEGORIES,
        *REVIEW_FEATURES,
        "review_score",
    ]
    return features.filter(col("review_score").isNotNull()).select(*columns)


def filter_valid_scores(reviewed_df: DataFrame) -> DataFrame:
    """Return reviewed orders whose score is in ``REVIEW_SCORES``."""
    return reviewed_df.filter(col("review_score").isin(REVIEW_SCORES))


def anomaly_dataset(
    items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build size, value and payment features for orders with a purchase timestamp and at least one line.

    Orphan product and seller IDs in ``items`` must already be null.
    """
    payment_cols = [*PAYMENT_MEASURES, "average_installments"]
    valid_orders_df = orders.filter(col("order_purchase_timestamp").isNotNull())
    derived_cols = {
        "freight_ratio": ratio_if_positive("total_freight", "total_price"),
        "payment_to_order_ratio": ratio_if_positive(
            "total_payment_value", "total_order_value"
        ),
        "average_item_value": col("total_order_value") / col("item_count"),
    }
    return (
        valid_orders_df.select("order_id", "order_purchase_timestamp", "order_status")
        .join(
            _with_id_ranks(items).groupBy("order_id").agg(*_basket_measures()),
            "order_id",
        )
        .join(
            payment_features(payments).select("order_id", *payment_cols),
            "order_id",
            "left",
        )
        .fillna(0, payment_cols)
        .withColumns(derived_cols | _purchase_calendar("order_purchase_timestamp"))
    )
