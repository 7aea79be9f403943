"""The star schema: five dimension tables and three fact tables, built from cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    nanvl,
    quarter,
    sequence,
    weekofyear,
    when,
    xxhash64,
    year,
)

from tillsight.functions.dates import date_key
from tillsight.functions.money import line_total
from tillsight.operators.cleaning import ORDER_TIMES
from tillsight.operators.joins import skew_aware_join
from tillsight.operators.numbering import with_row_number, with_surrogate_key
from tillsight.operators.sales import ORDER_CONTEXT_COLUMNS
from tillsight.sources.schemas import EXPORT_COLUMNS

# The primary key of each star schema table, which is also its first column.
PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_seller": "seller_key",
    "dim_date": "date_key",
    "dim_order": "order_key",
    "fact_sales": "sales_key",
    "fact_payments": "payment_key",
    "fact_reviews": "review_key",
}
SALES_DIMENSIONS = ["dim_customer", "dim_product", "dim_seller"]
CATEGORY_COLUMN = "product_category_name_english"
UNKNOWN_LABEL = "Unknown"
PRODUCT_COUNTS = [
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
]
PRODUCT_SIZES = [
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
ORDER_ATTRIBUTES = ["customer_id", "order_status", *ORDER_TIMES, "delivery_days"]
REVIEW_COLUMNS = [
    "review_id",
    "order_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
]
LINE_KEY = ["order_id", "order_item_id"]
LINE_IDS = ["customer_id", "product_id", "seller_id"]
# Natural keys used to assign surrogate keys. Reviews have no natural key.
NATURAL_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_seller": ["seller_id"],
    "dim_order": ["order_id"],
    "fact_sales": LINE_KEY,
    "fact_payments": ["order_id", "payment_sequential"],
}


def coalesce_unknown(column: str) -> Column:
    """Replace nulls in a string column with ``UNKNOWN_LABEL``."""
    return coalesce(column, lit(UNKNOWN_LABEL))


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add English category names to products, fix misspelled column names and replace NaN with null."""
    renamed_df = products.withColumnsRenamed(
        {
            "product_name_lenght": "product_name_length",
            "product_description_lenght": "product_description_length",
        }
    )
    return skew_aware_join(
        renamed_df, translation, "product_category_name", how="left"
    ).select(
        "product_id",
        "product_category_name",
        CATEGORY_COLUMN,
        *PRODUCT_COUNTS,
        *(nanvl(column, lit(None)).alias(column) for column in PRODUCT_SIZES),
    )


def _with_primary_key(
    rows: DataFrame, table: str, keys: DataFrame | None = None
) -> DataFrame:
    return with_surrogate_key(rows, PRIMARY_KEYS[table], NATURAL_KEYS[table], keys=keys)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per ``customer_id``. IDs belonging to the same person are not merged."""
    return _with_primary_key(
        customers.select(*EXPORT_COLUMNS["raw_customers"]), "dim_customer"
    )


def dim_product(translated_products: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, including those without sales."""
    return _with_primary_key(translated_products, "dim_product")


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller, including those without sales."""
    return _with_primary_key(
        sellers.select(*EXPORT_COLUMNS["raw_sellers"]), "dim_seller"
    )


def dim_order(orders: DataFrame) -> DataFrame:
    """Build the order dimension: one row per order of any status, with its lifecycle timestamps."""
    return _with_primary_key(orders.select("order_id", *ORDER_ATTRIBUTES), "dim_order")


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the first order date to the last. Weeks follow ISO 8601."""
    date_range = orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    full_date = col("full_date")
    return date_range.select(
        explode(sequence("first", "last")).alias("full_date")
    ).select(
        date_key(full_date).alias("date_key"),
        full_date,
        year(full_date).alias("year"),
        quarter(full_date).alias("quarter"),
        month(full_date).alias("month"),
        date_format(full_date, "MMMM").alias("month_name"),
        weekofyear(full_date).alias("week"),
        dayofmonth(full_date).alias("day"),
        date_format(full_date, "EEEE").alias("day_name"),
    )


def sales_measures() -> list[Column]:
    """Return the date key and amount columns of the sales fact table."""
    return [
        date_key("order_date").alias("order_date_key"),
        col("price"),
        col("freight_value"),
        line_total("price", "freight_value").alias("total_item_value"),
    ]


def with_dimension_key(
    rows: DataFrame, dimension: DataFrame, dimension_name: str
) -> DataFrame:
    """Look up the dimension's surrogate key. Natural keys with no match in the dimension are set to null."""
    surrogate_key, (natural_key,) = (
        PRIMARY_KEYS[dimension_name],
        NATURAL_KEYS[dimension_name],
    )
    joined_df = skew_aware_join(
        rows, dimension.select(natural_key, surrogate_key), natural_key, how="left"
    )
    return joined_df.withColumn(
        natural_key, when(col(surrogate_key).isNotNull(), col(natural_key))
    )


def has_unique_ids(dimension: DataFrame, dimension_name: str) -> bool:
    """Check by hash whether the dimension's natural keys are unique. A hash collision gives a false negative."""
    return (
        dimension.groupBy(xxhash64(*NATURAL_KEYS[dimension_name]))
        .count()
        .filter(col("count") > 1)
        .count()
        == 0
    )


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
    unique_ids: bool = False,
) -> DataFrame:
    """Build the sales fact: one row per item with a matching order, plus dimension keys. Unmatched IDs become null.

    Customers are looked up once per order and items are joined to orders last, so only surrogate key assignment
    shuffles full rows. It scans item and order IDs twice, so materialize both first if ``sales_key`` will be read.
    With ``unique_ids``, dimension joins cannot fan out, so lines are counted without the dimension lookups.
    """
    keys = (
        skew_aware_join(items.select(*LINE_KEY), orders.select("order_id"), "order_id")
        if unique_ids
        else None
    )
    items = with_dimension_key(
        with_dimension_key(items, sellers, "dim_seller"), products, "dim_product"
    )
    orders = with_dimension_key(
        orders.select("order_id", *ORDER_CONTEXT_COLUMNS), customers, "dim_customer"
    )
    fact = _with_primary_key(
        skew_aware_join(items, orders, "order_id"), "fact_sales", keys
    )
    return fact.select(
        "sales_key",
        *LINE_KEY,
        *map(PRIMARY_KEYS.get, SALES_DIMENSIONS),
        *LINE_IDS,
        *sales_measures(),
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Build the payments fact: one row per payment, including those without a matching order."""
    return _with_primary_key(
        payments.select(*EXPORT_COLUMNS["raw_payments"]), "fact_payments"
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """Build the reviews fact, excluding comment text. Duplicate rows are kept, each with its own surrogate key."""
    return with_row_number(reviews.select(*REVIEW_COLUMNS), "review_key")
