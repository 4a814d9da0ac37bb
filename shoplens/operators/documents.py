"""Document-style views of the shop entities.

These are the lookups and small pipelines an analyst runs against a
document store (find with a filter and a projection, group, nest related
records), expressed as DataFrame functions.  Nested results use
``ArrayType(StructType)`` and ``StructType`` columns.  ``_id`` stands for
the entity's key.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ts
from shoplens.operators.common import unique

ORDER_COLUMNS = (
    "order_id",
    "created_at",
    "website_session_id",
    "user_id",
    "primary_product_id",
    "items_purchased",
    "price_usd",
    "cogs_usd",
)
SESSION_COLUMNS = (
    "website_session_id",
    "created_at",
    "user_id",
    "is_repeat_session",
    "utm_source",
    "utm_campaign",
    "utm_content",
    "device_type",
    "http_referer",
)


def nest_join(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_key: str,
    as_field: str,
    element_columns: Sequence[str],
    sort_key: str,
) -> DataFrame:
    """Attach to each parent the array of its matching children.

    Children are grouped on their key *before* the join, so a parent with
    no match gets ``[]`` rather than ``[NULL]``, and keys match NULL to
    NULL.  Elements are sorted by ``sort_key``, which must be the first of
    ``element_columns``.
    """
    if element_columns[0] != sort_key:
        raise ValueError("sort_key must be the first element column")
    nested = children.groupBy(F.col(child_key).alias("__key")).agg(
        F.array_sort(F.collect_list(F.struct(*element_columns))).alias(as_field)
    )
    empty = F.array_compact(F.array(F.lit(None).cast(nested.schema[as_field].dataType.elementType)))
    return (
        parents.join(nested, parents[parent_key].eqNullSafe(nested["__key"]), "left")
        .drop("__key")
        .withColumn(as_field, F.coalesce(F.col(as_field), empty))
    )


def orders_between(orders: DataFrame, first: str = "2012-03-19", before: str = "2012-03-25") -> DataFrame:
    """Orders placed at or after ``first`` and strictly before ``before``."""
    return unique(
        orders.where((F.col("created_at") >= ts(first)) & (F.col("created_at") < ts(before))).select(
            *ORDER_COLUMNS
        ),
        "order_id",
    )


def distinct_values(df: DataFrame, field: str = "utm_source") -> DataFrame:
    """Distinct values of one field, NULL included, unchanged."""
    return df.select(field).distinct()


def orders_for_products(orders: DataFrame, product_ids: Sequence[int] = (1, 2)) -> DataFrame:
    """Orders whose primary product is in a list."""
    return unique(
        orders.where(F.col("primary_product_id").isin(list(product_ids))).select(*ORDER_COLUMNS),
        "order_id",
    )


def order_costs(orders: DataFrame, product_id: int = 4) -> DataFrame:
    """Id, price and cost of one primary product's orders."""
    return unique(
        orders.where(F.col("primary_product_id") == F.lit(product_id)).select(
            F.col("order_id").alias("_id"), "price_usd", "cogs_usd"
        ),
        "_id",
    )


def segment_sessions(
    sessions: DataFrame,
    device_type: str = "desktop",
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Sessions that match every attribute exactly; NULL matches nothing."""
    return unique(
        sessions.where(
            (F.col("device_type") == F.lit(device_type))
            & (F.col("utm_source") == F.lit(utm_source))
            & (F.col("utm_campaign") == F.lit(utm_campaign))
        ).select(*SESSION_COLUMNS),
        "website_session_id",
    )


def revenue_by_basket_size(orders: DataFrame, product_id: int = 1) -> DataFrame:
    """One primary product's revenue per number of items in the order; a
    group of NULL prices totals 0.00."""
    return (
        unique(
            orders.where(F.col("primary_product_id") == F.lit(product_id)).select(
                "order_id", "items_purchased", "price_usd"
            ),
            "order_id",
        )
        .groupBy(F.col("items_purchased").alias("_id"))
        .agg(F.coalesce(F.sum("price_usd"), F.lit(0).cast("decimal(22,2)")).alias("total"))
    )


def products_with_orders(
    products: DataFrame, orders: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Each product with the array of the orders in which it is primary,
    sorted by order id; ``[]`` when there is none.

    ``fields`` limits the order columns kept in each element (``order_id``
    always comes first).  Each array holds every matching order, so for a
    best-selling product it is as large as that product's order history.
    """
    cols = list(fields) if fields else list(ORDER_COLUMNS)
    if cols[0] != "order_id":
        cols = ["order_id"] + [c for c in cols if c != "order_id"]
    o = unique(orders.select(*ORDER_COLUMNS), "order_id").withColumn(
        "__primary", F.col("primary_product_id")
    )
    p = unique(products.select("product_id", "created_at", "product_name"), "product_id")
    return nest_join(p, o, "product_id", "__primary", "related_orders", cols, "order_id")


def orders_by_primary_product(orders: DataFrame, since: str = "2012-03-20") -> DataFrame:
    """Number of orders per primary product, from ``since`` on (inclusive)."""
    return (
        unique(
            orders.where(F.col("created_at") >= ts(since)).select("order_id", "primary_product_id"),
            "order_id",
        )
        .groupBy(F.col("primary_product_id").alias("_id"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def product_margin_ranking(items: DataFrame) -> DataFrame:
    """Revenue, cost and their difference per product, largest margin first;
    ``_id`` is a struct holding the product id."""
    return (
        unique(items.select("order_item_id", "product_id", "price_usd", "cogs_usd"), "order_item_id")
        .groupBy("product_id")
        .agg(F.sum("price_usd").alias("price"), F.sum("cogs_usd").alias("cost"))
        .select(
            F.struct(F.col("product_id").alias("id")).alias("_id"),
            "price",
            "cost",
            (F.col("price") - F.col("cost")).alias("benefit"),
        )
        .orderBy(F.desc("benefit"))
    )


def sessions_by_source(sessions: DataFrame) -> DataFrame:
    """Sessions per traffic source, NULL a group of its own, largest first."""
    return (
        unique(sessions.select("website_session_id", "utm_source"), "website_session_id")
        .groupBy(F.col("utm_source").alias("_id"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("_id"))
    )


def conditional_discount(orders: DataFrame, threshold: str = "48", factor: str = "0.9") -> DataFrame:
    """Each order's price before and after a discount on prices strictly
    above ``threshold``; exact decimal arithmetic, no rounding, no id."""
    price = F.col("price_usd")
    discounted = price * F.lit(Decimal(factor)).cast("decimal(2,1)")
    return unique(orders.select("order_id", "price_usd"), "order_id").select(
        price.alias("originalPrice"),
        F.when(price > F.lit(Decimal(threshold)), discounted)
        .otherwise(price)
        .cast("decimal(15,3)")
        .alias("finalprice"),
    )


def order_item_flags(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with its buyer and the primary flag of every line, sorted
    by line id; ``[]`` for an order without lines."""
    o = unique(orders.select("order_id", "user_id"), "order_id")
    lines = unique(items.select("order_item_id", "order_id", "is_primary_item"), "order_item_id")
    nested = nest_join(
        o, lines, "order_id", "order_id", "lines", ["order_item_id", "is_primary_item"], "order_item_id"
    )
    return nested.select(
        F.col("order_id").alias("_id"),
        "user_id",
        F.transform("lines", lambda x: F.struct(x["is_primary_item"].alias("is_primary_item"))).alias(
            "primary_product"
        ),
    )


# --- Check SQL (DuckDB) over the raw feeds, as tests of the views ---------

ORDERS_BETWEEN_SQL = """
SELECT DISTINCT * FROM shop_orders
WHERE created_at >= TIMESTAMP '2012-03-19' AND created_at < TIMESTAMP '2012-03-25'
"""

DISTINCT_UTM_SOURCES_SQL = """
SELECT DISTINCT utm_source FROM website_sessions
"""

ORDERS_FOR_PRIMARY_PRODUCTS_SQL = """
SELECT DISTINCT * FROM shop_orders WHERE primary_product_id IN (1, 2)
"""

PRODUCT_ORDER_COSTS_SQL = """
SELECT DISTINCT order_id AS _id, price_usd, cogs_usd FROM shop_orders WHERE primary_product_id = 4
"""

DESKTOP_GSEARCH_NONBRAND_SESSIONS_SQL = """
SELECT DISTINCT * FROM website_sessions
WHERE device_type = 'desktop' AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
"""

BASKET_SIZE_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT items_purchased AS _id, CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(22, 2)) AS total
FROM o WHERE primary_product_id = 1
GROUP BY items_purchased
"""

PRODUCTS_WITH_RELATED_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT DISTINCT * FROM products),
     n AS (SELECT primary_product_id,
                  list(struct_pack(order_id := order_id, created_at := created_at,
                                   website_session_id := website_session_id, user_id := user_id,
                                   primary_product_id := primary_product_id,
                                   items_purchased := items_purchased, price_usd := price_usd,
                                   cogs_usd := cogs_usd) ORDER BY order_id) AS related_orders
           FROM o GROUP BY primary_product_id)
SELECT p.product_id, p.created_at, p.product_name,
       COALESCE(n.related_orders, []) AS related_orders
FROM p LEFT JOIN n ON n.primary_product_id = p.product_id
"""

ORDERS_BY_PRIMARY_PRODUCT_SINCE_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT primary_product_id AS _id, CAST(COUNT(*) AS BIGINT) AS count
FROM o WHERE created_at >= TIMESTAMP '2012-03-20'
GROUP BY primary_product_id
"""

PRODUCT_MARGIN_RANKING_SQL = """
WITH oi AS (SELECT DISTINCT * FROM order_items)
SELECT struct_pack(id := product_id) AS _id,
       CAST(SUM(price_usd) AS DECIMAL(22, 2)) AS price,
       CAST(SUM(cogs_usd) AS DECIMAL(22, 2)) AS cost,
       CAST(SUM(price_usd) - SUM(cogs_usd) AS DECIMAL(23, 2)) AS benefit
FROM oi GROUP BY product_id
ORDER BY benefit DESC
"""

SESSIONS_BY_UTM_SOURCE_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions)
SELECT utm_source AS _id, CAST(COUNT(*) AS BIGINT) AS count
FROM s GROUP BY utm_source ORDER BY count DESC
"""

ORDER_PRICE_DISCOUNT_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT price_usd AS originalPrice,
       CAST(CASE WHEN price_usd > 48 THEN price_usd * 0.9 ELSE price_usd END AS DECIMAL(15, 3)) AS finalprice
FROM o
"""

ORDER_ITEM_PRIMARY_FLAGS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     oi AS (SELECT DISTINCT * FROM order_items),
     n AS (SELECT order_id,
                  list(struct_pack(is_primary_item := is_primary_item) ORDER BY order_item_id) AS flags
           FROM oi GROUP BY order_id)
SELECT o.order_id AS _id, o.user_id, COALESCE(n.flags, []) AS primary_product
FROM o LEFT JOIN n ON n.order_id = o.order_id
"""
