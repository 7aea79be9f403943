"""Schemas of the eight raw exports.

Order timestamps and amounts are strings because the exports contain unparseable values, which
must be preserved for data profiling.
"""

from __future__ import annotations

EXPORT_COLUMNS: dict[str, dict[str, str]] = {
    "raw_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_approved_at": "string",
        "order_delivered_carrier_date": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "raw_order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "price": "string",
        "freight_value": "string",
    },
    "raw_payments": {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "string",
        "payment_value": "string",
    },
    "raw_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    "raw_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "int",
        "product_description_lenght": "int",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Deduplication keys for each export. Reviews have no such key.
EXPORT_KEYS: dict[str, list[str]] = {
    "raw_orders": ["order_id"],
    "raw_order_items": ["order_id", "order_item_id"],
    "raw_payments": ["order_id", "payment_sequential"],
    "raw_customers": ["customer_id"],
    "raw_products": ["product_id"],
    "raw_sellers": ["seller_id"],
    "raw_translation": ["product_category_name"],
}


def normalize_column_name(column: str) -> str:
    """Trim and lowercase a column name, replacing inner spaces with underscores."""
    return column.strip().lower().replace(" ", "_")


def export_schema(name: str) -> str:
    """Return an export's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in EXPORT_COLUMNS[name].items()
    )
