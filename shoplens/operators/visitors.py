"""Visitors: whether they come back and buy, and page hits with their visit's fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import ratio, zero_if_null_money
from shoplens.operators.common import PAGEVIEW, SESSION, unique


def _month(column: str) -> Column:
    return F.trunc(F.col(column).cast("date"), "month")


def cohort_retention(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return visits and purchases of visitors, by the month of their first visit.

    One row per cohort and month since in which a visitor of the cohort has a
    session or an order: the cohort's visitors, those with a session and with an
    order in that month, the revenue and the share that came back.  Orders before
    the cohort's month and of users without sessions don't count.
    """
    placed = unique(orders.select("order_id", "user_id", "created_at", "price_usd"), "order_id")
    visits = sessions.select("user_id", _month("created_at").alias("month"), F.lit(True).alias("visited"))
    sales = placed.select("user_id", _month("created_at").alias("month"), "price_usd")
    # A row per visitor and month, so that a visitor's rows are few.
    months = (
        visits.unionByName(sales, allowMissingColumns=True)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "month")
        .agg(
            F.max("visited").alias("visited"),
            F.count("price_usd").alias("orders"),
            F.sum("price_usd").alias("revenue"),
        )
    )
    first = F.min(F.when(F.col("visited"), F.col("month"))).over(Window.partitionBy("user_id"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = (
        months.withColumn("cohort_month", first)
        .where(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(
            F.count("visited").alias("active_visitors"),
            F.count_if(F.col("orders") > 0).alias("buyers"),
            zero_if_null_money(F.sum("revenue")).alias("revenue"),
        )
    )
    # All of a cohort's visitors are active in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_visitors")))
    return cohorts.withColumn("cohort_visitors", everyone.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", "months_since", "cohort_visitors", "active_visitors", "buyers", "revenue",
        ratio("active_visitors", "cohort_visitors").alias("retention_rate"),
    )


def page_address(url: str) -> Column:
    """A page's address in one spelling: lower case, without query string,
    outer spaces and closing slashes; ``/`` if nothing is left."""
    page = F.lower(F.regexp_extract(url, "^[^?#]*", 0))
    page = F.btrim(F.rtrim(page, F.lit(" /")), F.lit(" "))
    return F.when(page == "", F.lit("/")).otherwise(page)


def enriched_pageviews(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every distinct pageview with its page address and its visit's user,
    device, source and campaign; NULLs for hits of unknown visits.

    Repeated rows of both feeds are exact copies and collapse after the join.
    Until then both sides come straight from their shuffles, which lets Spark
    split a visit with very many hits.
    """
    tags = (F.lower(F.trim(tag)).alias(tag) for tag in ("utm_source", "utm_campaign"))
    hits = pageviews.select(PAGEVIEW, "created_at", SESSION, page_address("pageview_url").alias("page"))
    joined = hits.join(sessions.select(SESSION, "user_id", "device_type", *tags), SESSION, "left")
    columns = (PAGEVIEW, "created_at", SESSION, "page", "user_id", "device_type", "utm_source", "utm_campaign")
    return joined.select(*columns).repartition(PAGEVIEW).distinct()


# The same results as plain DuckDB statements over the raw feeds.

VISITOR_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT user_id, date_trunc('month', created_at)::DATE AS month FROM website_sessions),
     cohort AS (SELECT user_id, MIN(month) AS cohort_month FROM s GROUP BY user_id),
     size AS (SELECT cohort_month, COUNT(*) AS cohort_visitors FROM cohort GROUP BY 1),
     o AS (SELECT user_id, date_trunc('month', created_at)::DATE AS month, SUM(price_usd) AS revenue
           FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1, 2),
     active AS (SELECT cohort_month, month, COUNT(*) AS visitors FROM s JOIN cohort USING (user_id) GROUP BY 1, 2),
     bought AS (SELECT cohort_month, month, COUNT(*) AS buyers, SUM(revenue) AS revenue
                FROM o JOIN cohort USING (user_id) WHERE month >= cohort_month GROUP BY 1, 2)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       CAST(cohort_visitors AS BIGINT) AS cohort_visitors, COALESCE(visitors, 0)::BIGINT AS active_visitors,
       COALESCE(buyers, 0)::BIGINT AS buyers, CAST(COALESCE(revenue, 0) AS DECIMAL(22, 2)) AS revenue,
       COALESCE(visitors, 0)::DOUBLE / cohort_visitors AS retention_rate
FROM active FULL JOIN bought USING (cohort_month, month) JOIN size USING (cohort_month)
"""

WRITE_ENRICHED_PAGEVIEWS_SQL = """
WITH p AS (SELECT DISTINCT * FROM website_pageviews),
     s AS (SELECT DISTINCT * FROM website_sessions)
SELECT website_pageview_id, p.created_at, website_session_id,
       CASE WHEN pageview_url IS NOT NULL THEN COALESCE(NULLIF(
         ltrim(rtrim(lower(regexp_extract(pageview_url, '^[^?#]*')), ' /'), ' '), ''), '/') END AS page,
       s.user_id, s.device_type, lower(trim(s.utm_source, ' ')) AS utm_source,
       lower(trim(s.utm_campaign, ' ')) AS utm_campaign
FROM p LEFT JOIN s USING (website_session_id)
"""
