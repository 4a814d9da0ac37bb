"""Data-quality report over the raw feeds.

For each feed: raw rows, distinct keys, repeated rows (rows minus distinct
keys) and orphan rows whose reference points nowhere.  Every number is one
aggregate; orphan checks are anti-joins on de-duplicated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.common import unique
from shoplens.sources.schemas import KEYS


def _feed_checks(name: str, raw: DataFrame, orphans: DataFrame | None) -> DataFrame:
    key = KEYS[name]
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("distinct_ids"),
    )
    orphan = orphans.agg(F.count(F.lit(1))).scalar() if orphans is not None else F.lit(0).cast("bigint")
    return counts.select(
        F.lit(name).alias("table_name"),
        F.explode(
            F.array(
                F.struct(F.lit("rows").alias("check_name"), F.col("rows").alias("value")),
                F.struct(F.lit("distinct_ids").alias("check_name"), F.col("distinct_ids").alias("value")),
                F.struct(
                    F.lit("repeated_rows").alias("check_name"),
                    (F.col("rows") - F.col("distinct_ids")).alias("value"),
                ),
                F.struct(F.lit("orphan_rows").alias("check_name"), orphan.alias("value")),
            )
        ).alias("c"),
    ).select("table_name", "c.check_name", "c.value")


def data_quality_report(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    refunds: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Counts of rows, distinct ids, repeated rows and dangling references
    per feed: ``table_name, check_name, value``."""
    # Plain ids, so that Spark can split the join where one session has very many hits.
    session_ids = sessions.select("website_session_id")
    order_ids = orders.select("order_id").distinct()
    item_ids = items.select("order_item_id").distinct()
    orphan_pageviews = (
        pageviews.select("website_pageview_id", "website_session_id")
        .distinct()
        .join(session_ids, "website_session_id", "left_anti")
    )
    orphan_orders = (
        orders.where(F.col("website_session_id").isNotNull())
        .select("order_id", "website_session_id")
        .distinct()
        .join(session_ids, "website_session_id", "left_anti")
    )
    orphan_items = items.select("order_item_id", "order_id").distinct().join(order_ids, "order_id", "left_anti")
    orphan_refunds = (
        refunds.select("order_item_refund_id", "order_item_id")
        .distinct()
        .join(item_ids, "order_item_id", "left_anti")
    )
    parts = [
        _feed_checks("website_sessions", sessions, None),
        _feed_checks("website_pageviews", pageviews, orphan_pageviews),
        _feed_checks("shop_orders", orders, orphan_orders),
        _feed_checks("order_items", items, orphan_items),
        _feed_checks("order_item_refunds", refunds, orphan_refunds),
        _feed_checks("products", products, None),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def reconcile_orders(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Orders whose recorded totals disagree with their lines or refunds.

    One row per failed check, with the ``recorded`` and the ``found`` value:
    the number of ``items``, their ``price`` and ``cost`` must be equal, and the
    ``refunds`` of an order's lines no more than its price.  An order without
    lines is compared with 0.
    """
    money = "decimal(22,2)"
    paid_back = unique(refunds.select("order_item_refund_id", "order_item_id", "refund_amount_usd"), "order_item_refund_id")
    paid_back = paid_back.groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("refunds"))
    lines = unique(items.select("order_item_id", "order_id", "price_usd", "cogs_usd"), "order_item_id")
    found = lines.join(paid_back, "order_item_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price_usd").alias("price"),
        F.sum("cogs_usd").alias("cost"),
        F.sum("refunds").alias("refunds"),
    )
    recorded = unique(orders.select("order_id", "items_purchased", "price_usd", "cogs_usd"), "order_id")
    pairs = {
        "items": ("items_purchased", "lines"),
        "price": ("price_usd", "price"),
        "cost": ("cogs_usd", "cost"),
        "refunds": ("price_usd", "refunds"),
    }
    checks = F.array(*(
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(left).cast(money).alias("recorded"),
            F.coalesce(F.col(right), F.lit(0)).cast(money).alias("found"),
        )
        for name, (left, right) in pairs.items()
    ))
    failed = F.when(F.col("check_name") == "refunds", F.col("found") > F.col("recorded")).otherwise(
        ~F.col("found").eqNullSafe(F.col("recorded"))
    )
    return recorded.join(found, "order_id", "left").select("order_id", F.inline(checks)).where(failed)


RECONCILE_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     i AS (SELECT DISTINCT * FROM order_items),
     r AS (SELECT DISTINCT * FROM order_item_refunds),
     f AS (SELECT order_id, COUNT(*) AS n, SUM(price_usd) AS price, SUM(cogs_usd) AS cost FROM i GROUP BY 1),
     b AS (SELECT i.order_id, SUM(refund_amount_usd) AS refunds FROM i JOIN r USING (order_item_id) GROUP BY 1),
     c AS (SELECT order_id, unnest(['items', 'price', 'cost', 'refunds']) AS check_name,
                  unnest([items_purchased, price_usd, cogs_usd, price_usd]::DECIMAL(22, 2)[]) AS recorded,
                  unnest([COALESCE(n, 0), COALESCE(price, 0), COALESCE(cost, 0), COALESCE(refunds, 0)]::DECIMAL(22, 2)[])
                    AS found
           FROM o LEFT JOIN f USING (order_id) LEFT JOIN b USING (order_id))
SELECT * FROM c WHERE CASE WHEN check_name = 'refunds' THEN found > recorded ELSE found IS DISTINCT FROM recorded END
"""



# --- Check SQL (DuckDB) over the raw feeds, as a test of the report -----

DATA_QUALITY_REPORT_SQL = """
WITH counts AS (
  SELECT 'website_sessions' AS t, COUNT(*) AS n, COUNT(DISTINCT website_session_id) AS d, 0 AS o FROM website_sessions
  UNION ALL
  SELECT 'website_pageviews', COUNT(*), COUNT(DISTINCT website_pageview_id),
         (SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews
          WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions))
  FROM website_pageviews
  UNION ALL
  SELECT 'shop_orders', COUNT(*), COUNT(DISTINCT order_id),
         (SELECT COUNT(DISTINCT order_id) FROM shop_orders
          WHERE website_session_id IS NOT NULL
            AND website_session_id NOT IN (SELECT website_session_id FROM website_sessions))
  FROM shop_orders
  UNION ALL
  SELECT 'order_items', COUNT(*), COUNT(DISTINCT order_item_id),
         (SELECT COUNT(DISTINCT order_item_id) FROM order_items
          WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
  FROM order_items
  UNION ALL
  SELECT 'order_item_refunds', COUNT(*), COUNT(DISTINCT order_item_refund_id),
         (SELECT COUNT(DISTINCT order_item_refund_id) FROM order_item_refunds
          WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items))
  FROM order_item_refunds
  UNION ALL
  SELECT 'products', COUNT(*), COUNT(DISTINCT product_id), 0 FROM products)
SELECT t AS table_name, c AS check_name, CAST(v AS BIGINT) AS value
FROM counts,
     LATERAL (VALUES ('rows', n), ('distinct_ids', d), ('repeated_rows', n - d), ('orphan_rows', o)) AS x(c, v)
"""
