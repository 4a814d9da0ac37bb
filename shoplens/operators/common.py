"""Per-session building blocks shared by several reports.

All of them are aggregations (partial on the map side, final after one
shuffle on the session key), so a session with millions of hits, such as a
monitoring robot, is reduced to one row per map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION = "website_session_id"
PAGEVIEW = "website_pageview_id"

#: Metadata of a key column whose table has one row per key.
UNIQUE = "unique"


def unique(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: repeated deliveries are exact copies of a row,
    so whole-row ``distinct`` over the projected columns keeps one per key.

    A whole-row distinct is a hash aggregate with no buffers (fast), where
    ``dropDuplicates([key])`` needs ``first()`` buffers for the other
    columns and falls back to a sort-based aggregate.  Copies collapse in
    the map-side partial aggregate, so a much-repeated row never moves in
    bulk.  Project and filter *before* calling this, so that both reach the
    Parquet scan.
    """
    if key not in df.columns:
        raise ValueError(f"{key!r} is not a column of the frame")
    if df.schema[key].metadata.get(UNIQUE):
        return df
    return df.distinct()


def without_repeats(feed: DataFrame, key: str) -> DataFrame:
    """A feed's distinct rows, with a note on the key column that keeps
    ``unique`` from comparing them again.  Parquet files keep the note."""
    rest = [c for c in feed.columns if c != key]
    return feed.distinct().select(F.col(key).alias(key, metadata={UNIQUE: True}), *rest).select(*feed.columns)


def hits_of(pageviews: DataFrame, session_ids: DataFrame) -> DataFrame:
    """The distinct pageviews of some sessions, which may be listed repeatedly.

    One session can hold a large share of all hits.  Both sides enter the join
    straight from their shuffles and its result is dealt by pageview, so Spark
    can split such a session over several tasks.
    """
    found = pageviews.join(session_ids.select(SESSION), SESSION, "left_semi")
    return unique(found.repartition(PAGEVIEW), PAGEVIEW)


def session_orders(orders: DataFrame) -> DataFrame:
    """Per session: number of distinct orders and their revenue.

    Orders without a session (phone orders) are left out.
    ``website_session_id, orders, revenue``.
    """
    return (
        unique(orders.select("order_id", SESSION, "price_usd"), "order_id")
        .where(F.col(SESSION).isNotNull())
        .groupBy(SESSION)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_usd").alias("revenue"),
        )
    )


def session_pageview_stats(pageviews: DataFrame) -> DataFrame:
    """Per session: distinct pageviews, landing and exit URL, first and
    last hit time.

    ``website_session_id, pageviews, landing_page, exit_page, first_seen,
    last_seen``.  A NULL URL is kept as the landing or exit page.
    """
    pv = unique(pageviews.select(PAGEVIEW, SESSION, "pageview_url", "created_at"), PAGEVIEW)
    return pv.groupBy(SESSION).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.min_by("pageview_url", PAGEVIEW).alias("landing_page"),
        F.max_by("pageview_url", PAGEVIEW).alias("exit_page"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
