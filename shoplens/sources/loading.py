"""Load jobs: raw feeds in, clean tables and quarantine tables out.

Each loader reads its feed with the declared schema (a file whose columns
differ is rejected), keeps one row per key (repeated deliveries are exact
copies), sets aside rows whose reference points nowhere, writes the clean
table as Parquet under a target folder and returns it as read back.

Quarantine tables keep the feed's columns plus ``reason``.  Every row of a
feed lands in exactly one of the two tables (after copies collapse).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.readers import read_feed
from shoplens.sources.schemas import SCHEMAS

FEEDS = (
    "website_sessions",
    "website_pageviews",
    "shop_orders",
    "order_items",
    "order_item_refunds",
    "products",
)


def clean_path(target_dir: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{name}"


def quarantine_path(target_dir: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{name}_quarantine"


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _read_back(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _split(
    spark: SparkSession,
    flagged: DataFrame,
    name: str,
    target_dir: str,
) -> DataFrame:
    """Write rows with a NULL ``reason`` as the clean table and the others
    as the quarantine table; the flagged frame is computed once."""
    columns = [f.name for f in SCHEMAS[name].fields]
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(flagged.where(F.col("reason").isNull()).select(*columns), clean_path(target_dir, name))
        _write(
            flagged.where(F.col("reason").isNotNull()).select(*columns, "reason"),
            quarantine_path(target_dir, name),
        )
    finally:
        flagged.unpersist()
    return _read_back(spark, clean_path(target_dir, name), name)


def load_plain(spark: SparkSession, tables_dir: str, name: str, target_dir: str) -> DataFrame:
    """Load a feed that references nothing: validate, collapse copies,
    write.  Values are kept exactly as delivered."""
    raw = read_feed(spark, tables_dir, name)
    _write(raw.distinct(), clean_path(target_dir, name))
    return _read_back(spark, clean_path(target_dir, name), name)


def load_website_sessions(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """One row per session, every column unchanged, late rows kept."""
    return load_plain(spark, tables_dir, "website_sessions", target_dir)


def load_shop_orders(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """One row per order; phone orders and orders of unknown sessions are
    real sales and stay."""
    return load_plain(spark, tables_dir, "shop_orders", target_dir)


def load_products(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """One row per product."""
    return load_plain(spark, tables_dir, "products", target_dir)


def load_website_pageviews(
    spark: SparkSession, tables_dir: str, target_dir: str, sessions: DataFrame | None = None
) -> DataFrame:
    """Pageviews of known sessions; hits of unknown sessions are
    quarantined as 'unknown_session'.  ``sessions`` defaults to the raw
    session feed."""
    name = "website_pageviews"
    raw = read_feed(spark, tables_dir, name)
    if sessions is None:
        sessions = read_feed(spark, tables_dir, "website_sessions")
    # Plain ids and two joins, so that Spark can split a session with very many hits.
    hits, known = raw.distinct(), sessions.select("website_session_id")
    _write(hits.join(known, "website_session_id", "left_semi").select(*raw.columns), clean_path(target_dir, name))
    unknown = hits.join(known, "website_session_id", "left_anti").select(*raw.columns)
    _write(unknown.withColumn("reason", F.lit("unknown_session")), quarantine_path(target_dir, name))
    return _read_back(spark, clean_path(target_dir, name), name)


def load_order_items(
    spark: SparkSession, tables_dir: str, target_dir: str, orders: DataFrame | None = None
) -> DataFrame:
    """Order lines of known orders; lines of unknown orders are
    quarantined as 'unknown_order'."""
    raw = read_feed(spark, tables_dir, "order_items")
    if orders is None:
        orders = read_feed(spark, tables_dir, "shop_orders")
    known = orders.select("order_id").distinct().withColumn("__known", F.lit(True))
    flagged = (
        raw.distinct()
        .join(known, "order_id", "left")
        .withColumn("reason", F.when(F.col("__known").isNull(), F.lit("unknown_order")))
    )
    return _split(spark, flagged, "order_items", target_dir)


def load_order_item_refunds(
    spark: SparkSession, tables_dir: str, target_dir: str, items: DataFrame | None = None
) -> DataFrame:
    """Refunds that match a known order line with the same order; others
    are quarantined as 'unknown_line' or 'order_mismatch'.  A line may have
    several refunds."""
    raw = read_feed(spark, tables_dir, "order_item_refunds")
    if items is None:
        items = read_feed(spark, tables_dir, "order_items")
    lines = items.select("order_item_id", F.col("order_id").alias("__line_order")).distinct()
    flagged = (
        raw.distinct()
        .join(lines, "order_item_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("__line_order").isNull(), F.lit("unknown_line")).when(
                F.col("__line_order") != F.col("order_id"), F.lit("order_mismatch")
            ),
        )
    )
    return _split(spark, flagged, "order_item_refunds", target_dir)


def load_shop_tables(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Load all six feeds and report, per table, rows read, written and
    quarantined.  Fails before writing anything when a feed is missing or
    its columns do not match.  Reference checks use the clean parent
    tables written before them."""
    for name in FEEDS:
        read_feed(spark, tables_dir, name)
    # Loads that do not depend on each other are submitted together, in
    # three stages: parents, then their children, then refunds.
    with ThreadPoolExecutor(max_workers=3) as pool:
        sessions_job = pool.submit(load_website_sessions, spark, tables_dir, target_dir)
        orders_job = pool.submit(load_shop_orders, spark, tables_dir, target_dir)
        products_job = pool.submit(load_products, spark, tables_dir, target_dir)
        sessions, orders = sessions_job.result(), orders_job.result()
        pageviews_job = pool.submit(load_website_pageviews, spark, tables_dir, target_dir, sessions)
        items = pool.submit(load_order_items, spark, tables_dir, target_dir, orders).result()
        refunds_job = pool.submit(load_order_item_refunds, spark, tables_dir, target_dir, items)
        for job in (products_job, pageviews_job, refunds_job):
            job.result()
    reports = []
    for name in FEEDS:
        read = read_feed(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(clean_path(target_dir, name)).agg(F.count(F.lit(1))).scalar()
        if name in ("website_pageviews", "order_items", "order_item_refunds"):
            quarantined = spark.read.parquet(quarantine_path(target_dir, name)).agg(F.count(F.lit(1))).scalar()
        else:
            quarantined = F.lit(0).cast("bigint")
        reports.append(
            read.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                written.alias("rows_written"),
                quarantined.alias("rows_quarantined"),
            )
        )
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# --- Check SQL (DuckDB) over the raw feeds, as tests of the loads --------

LOAD_WEBSITE_SESSIONS_SQL = """
SELECT DISTINCT * FROM website_sessions
"""

LOAD_SHOP_ORDERS_SQL = """
SELECT DISTINCT * FROM shop_orders
"""

LOAD_WEBSITE_PAGEVIEWS_SQL = """
SELECT DISTINCT * FROM website_pageviews
WHERE website_session_id IN (SELECT website_session_id FROM website_sessions)
"""

LOAD_ORDER_ITEMS_SQL = """
SELECT DISTINCT * FROM order_items
WHERE order_id IN (SELECT order_id FROM shop_orders)
"""

LOAD_ORDER_ITEM_REFUNDS_SQL = """
SELECT DISTINCT r.* FROM order_item_refunds r
WHERE EXISTS (SELECT 1 FROM order_items i
              WHERE i.order_item_id = r.order_item_id AND i.order_id = r.order_id)
"""

LOAD_SHOP_TABLES_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
     oi AS (SELECT DISTINCT * FROM order_items),
     r AS (SELECT DISTINCT * FROM order_item_refunds),
     known_line AS (SELECT DISTINCT order_item_id, order_id FROM order_items)
SELECT 'website_sessions' AS table_name,
       (SELECT COUNT(*) FROM website_sessions)::BIGINT AS rows_read,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM website_sessions))::BIGINT AS rows_written,
       0::BIGINT AS rows_quarantined
UNION ALL
SELECT 'website_pageviews',
       (SELECT COUNT(*) FROM website_pageviews)::BIGINT,
       (SELECT COUNT(*) FROM pv WHERE website_session_id IN (SELECT website_session_id FROM website_sessions))::BIGINT,
       (SELECT COUNT(*) FROM pv WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions))::BIGINT
UNION ALL
SELECT 'shop_orders',
       (SELECT COUNT(*) FROM shop_orders)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))::BIGINT,
       0::BIGINT
UNION ALL
SELECT 'order_items',
       (SELECT COUNT(*) FROM order_items)::BIGINT,
       (SELECT COUNT(*) FROM oi WHERE order_id IN (SELECT order_id FROM shop_orders))::BIGINT,
       (SELECT COUNT(*) FROM oi WHERE order_id NOT IN (SELECT order_id FROM shop_orders))::BIGINT
UNION ALL
SELECT 'order_item_refunds',
       (SELECT COUNT(*) FROM order_item_refunds)::BIGINT,
       (SELECT COUNT(*) FROM r WHERE EXISTS (SELECT 1 FROM known_line k
              WHERE k.order_item_id = r.order_item_id AND k.order_id = r.order_id))::BIGINT,
       (SELECT COUNT(*) FROM r WHERE NOT EXISTS (SELECT 1 FROM known_line k
              WHERE k.order_item_id = r.order_item_id AND k.order_id = r.order_id))::BIGINT
UNION ALL
SELECT 'products',
       (SELECT COUNT(*) FROM products)::BIGINT,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM products))::BIGINT,
       0::BIGINT
"""
