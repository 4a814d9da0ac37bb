"""Declared schemas of the six shop feeds.

Times are zone-less (``TIMESTAMP_NTZ``), money is ``DECIMAL(12,2)`` dollars
and ids are ``BIGINT``.  The first column of each table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WEBSITE_SESSIONS = _schema(
    ("website_session_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("user_id", LongType()),
    ("is_repeat_session", IntegerType()),
    ("utm_source", StringType()),
    ("utm_campaign", StringType()),
    ("utm_content", StringType()),
    ("device_type", StringType()),
    ("http_referer", StringType()),
)

WEBSITE_PAGEVIEWS = _schema(
    ("website_pageview_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("website_session_id", LongType()),
    ("pageview_url", StringType()),
)

SHOP_ORDERS = _schema(
    ("order_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("website_session_id", LongType()),
    ("user_id", LongType()),
    ("primary_product_id", LongType()),
    ("items_purchased", LongType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("is_primary_item", IntegerType()),
    ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)

ORDER_ITEM_REFUNDS = _schema(
    ("order_item_refund_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("refund_amount_usd", MONEY),
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("product_name", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
    "products": PRODUCTS,
}

# Key column of each feed: rows that share it are exact copies.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
