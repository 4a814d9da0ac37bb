"""A/B test reports: the billing-page test and the landing-page test.

Results that an analyst would otherwise copy by hand from one query into
the next (the test's first pageview, the last session sent to the old
page) are one-row DataFrames here, used as scalar subqueries, so each
report is one lazy plan and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import erfc, ratio, segment_predicate, ts
from shoplens.operators.common import PAGEVIEW, SESSION, hits_of, session_orders, unique

BILLING_VARIANTS = ("/billing", "/billing-2")
LANDER_VARIANTS = ("/home", "/lander-1")


def variant_revenue(
    pageviews: DataFrame,
    orders: DataFrame,
    variants: Sequence[str] = BILLING_VARIANTS,
    after: str = "2012-09-10",
    before: str = "2012-11-10",
) -> DataFrame:
    """Distinct sessions and revenue per billing-page view for each page
    variant, on views strictly between ``after`` and ``before``.

    Revenue is summed per view, so a session that loaded the page twice
    counts its order twice.
    """
    views = unique(
        pageviews.where(
            F.col("pageview_url").isin(list(variants))
            & (F.col("created_at") > ts(after))
            & (F.col("created_at") < ts(before))
        ).select(PAGEVIEW, SESSION, "pageview_url"),
        PAGEVIEW,
    )
    return (
        views.join(session_orders(orders).select(SESSION, "revenue"), SESSION, "left")
        .groupBy(F.col("pageview_url").alias("billing_version_seen"))
        .agg(F.count_distinct(SESSION).alias("sessions"), F.sum("revenue").alias("revenue"))
        .select(
            "billing_version_seen",
            "sessions",
            ratio("revenue", "sessions").alias("revenue_per_billing_page_seen"),
        )
    )


def variant_traffic(
    pageviews: DataFrame,
    variants: Sequence[str] = BILLING_VARIANTS,
    first: str = "2012-10-27",
    last: str = "2012-11-27",
) -> DataFrame:
    """Views of either variant in a closed date range (views, not sessions)."""
    return unique(
        pageviews.where(
            F.col("pageview_url").isin(list(variants))
            & F.col("created_at").between(ts(first), ts(last))
        ).select(PAGEVIEW),
        PAGEVIEW,
    ).agg(F.count(F.lit(1)).alias("billing_sessions_past_month"))


def _pick(df: DataFrame, key: str, value: str, column: str) -> Column:
    """The ``column`` of the row whose ``key`` equals ``value`` (NULL if
    missing), as a scalar subquery."""
    return df.agg(F.max(F.when(F.col(key) == F.lit(value), F.col(column)))).scalar()


def variant_lift_value(
    revenue: DataFrame, traffic: DataFrame, variants: Sequence[str] = BILLING_VARIANTS
) -> DataFrame:
    """Treatment minus control revenue per view, and that lift times the
    views of the past month."""
    control, treatment = variants
    one = traffic.select(
        _pick(revenue, "billing_version_seen", control, "revenue_per_billing_page_seen").alias(
            "control_revenue"
        ),
        _pick(revenue, "billing_version_seen", treatment, "revenue_per_billing_page_seen").alias(
            "treatment_revenue"
        ),
        "billing_sessions_past_month",
    )
    return one.select(
        "control_revenue",
        "treatment_revenue",
        (F.col("treatment_revenue") - F.col("control_revenue")).alias("lift"),
        "billing_sessions_past_month",
        (
            (F.col("treatment_revenue") - F.col("control_revenue"))
            * F.col("billing_sessions_past_month")
        ).alias("test_value"),
    )


def first_variant_pageview(pageviews: DataFrame, url: str = "/lander-1") -> DataFrame:
    """Lowest pageview id of the new page (exact URL): the test's start."""
    return pageviews.where(F.col("pageview_url") == F.lit(url)).agg(
        F.min(PAGEVIEW).alias("first_test_pv")
    )


def session_landing_pages(
    sessions: DataFrame,
    pageviews: DataFrame,
    start: DataFrame,
    segment: Column | None = None,
    before: str = "2012-07-28",
    variants: Sequence[str] = LANDER_VARIANTS,
) -> DataFrame:
    """For segment sessions created before ``before``, the URL of the
    lowest pageview id at or above the test's start; only sessions whose
    landing page is one of ``variants`` are kept (filtered after the
    choice)."""
    seg = segment if segment is not None else segment_predicate()
    first_pv = start.agg(F.max("first_test_pv")).scalar()
    segment_ids = sessions.where(seg & (F.col("created_at") < ts(before)))
    candidate_views = pageviews.where(F.col(PAGEVIEW) >= first_pv).select(SESSION, PAGEVIEW, "pageview_url")
    return (
        hits_of(candidate_views, segment_ids)
        .groupBy(SESSION)
        .agg(F.min_by("pageview_url", PAGEVIEW).alias("landing_page"))
        .where(F.col("landing_page").isin(list(variants)))
    )


def landing_page_conversion(landings: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct sessions, their distinct orders and the conversion rate per
    landing page."""
    return (
        landings.join(session_orders(orders).select(SESSION, "orders"), SESSION, "left")
        .groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"),
        )
        .withColumn("conv_rate", ratio("orders", "sessions"))
    )


def last_control_session(
    sessions: DataFrame,
    pageviews: DataFrame,
    segment: Column | None = None,
    url: str = "/home",
    before: str = "2012-11-27",
) -> DataFrame:
    """Highest segment session id, created before ``before``, that viewed
    the control page at any point (a session id, despite the column name)."""
    seg = segment if segment is not None else segment_predicate()
    # Distinct first: a session that loads the page very often (a robot)
    # collapses on the map side instead of skewing the join's build side.
    control_views = pageviews.where(F.col("pageview_url") == F.lit(url)).select(SESSION).distinct()
    return (
        sessions.where(seg & (F.col("created_at") < ts(before)))
        .select(SESSION)
        .join(control_views, SESSION, "left_semi")
        .agg(F.max(SESSION).alias("most_recent_gsearch_nonbrand_home_pageview"))
    )


def sessions_since_test(
    sessions: DataFrame,
    last_control: DataFrame,
    segment: Column | None = None,
    before: str = "2012-11-27",
) -> DataFrame:
    """Number of segment sessions since the test; 0 when there is no control
    session."""
    later = later_sessions(sessions, last_control, segment, before)
    return later.agg(F.count(F.lit(1)).alias("sessions_since_test"))


def later_sessions(
    sessions: DataFrame,
    last_control: DataFrame,
    segment: Column | None = None,
    before: str = "2012-11-27",
) -> DataFrame:
    """Ids of segment sessions created before ``before`` with an id above the
    last control session."""
    seg = segment if segment is not None else segment_predicate()
    last = last_control.agg(F.max("most_recent_gsearch_nonbrand_home_pageview")).scalar()
    return unique(
        sessions.where(seg & (F.col("created_at") < ts(before)) & (F.col(SESSION) > last)).select(SESSION),
        SESSION,
    )


def incremental_revenue(
    incremental: DataFrame, later: DataFrame, orders: DataFrame, months: int = 4
) -> DataFrame:
    """The extra orders since the test, valued at the revenue per order of the
    later sessions, in total and per month."""
    placed = unique(orders.select("order_id", SESSION, "price_usd"), "order_id").join(later, SESSION, "left_semi")
    value = placed.agg(ratio(F.sum("price_usd"), F.count(F.lit(1))).alias("value")).scalar()
    revenue = F.col("incremental_orders") * F.col("revenue_per_order")
    return (
        incremental.select("incremental_orders", value.alias("revenue_per_order"))
        .withColumn("incremental_revenue", revenue)
        .withColumn("revenue_per_month", F.col("incremental_revenue") / F.lit(float(months)))
    )


def incremental_orders(
    conversion: DataFrame,
    later_sessions: DataFrame,
    variants: Sequence[str] = LANDER_VARIANTS,
    months: int = 4,
) -> DataFrame:
    """Conversion lift of the new page times the sessions it has received
    since, as extra orders in total and per month."""
    control, treatment = variants
    lift = _pick(conversion, "landing_page", treatment, "conv_rate") - _pick(
        conversion, "landing_page", control, "conv_rate"
    )
    return later_sessions.select(
        lift.alias("conv_lift"),
        "sessions_since_test",
    ).select(
        "conv_lift",
        "sessions_since_test",
        (F.col("conv_lift") * F.col("sessions_since_test")).alias("incremental_orders"),
        (F.col("conv_lift") * F.col("sessions_since_test") / F.lit(float(months))).alias(
            "orders_per_month"
        ),
    )


def two_proportion_test(
    landings: DataFrame, orders: DataFrame, variants: Sequence[str] = LANDER_VARIANTS
) -> DataFrame:
    """Two-proportion z-test of the treatment page's conversion against
    the control page's; two-sided p-value from the normal distribution."""
    control, treatment = variants
    converted = (
        orders.where(F.col(SESSION).isNotNull())
        .select(SESSION)
        .distinct()
        .withColumn("converted", F.lit(1))
    )
    per_session = landings.join(converted, SESSION, "left")
    is_c = F.col("landing_page") == F.lit(control)
    is_t = F.col("landing_page") == F.lit(treatment)
    counts = per_session.agg(
        F.count_if(is_c).alias("control_sessions"),
        F.count_if(is_c & F.col("converted").isNotNull()).alias("control_converted"),
        F.count_if(is_t).alias("treatment_sessions"),
        F.count_if(is_t & F.col("converted").isNotNull()).alias("treatment_converted"),
    )
    n0, x0 = F.col("control_sessions"), F.col("control_converted")
    n1, x1 = F.col("treatment_sessions"), F.col("treatment_converted")
    p0, p1 = ratio(x0, n0), ratio(x1, n1)
    pooled = ratio(x0 + x1, n0 + n1)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (ratio(F.lit(1), n0) + ratio(F.lit(1), n1)))
    z = F.try_divide(p1 - p0, se)
    return counts.select(
        "control_sessions",
        "control_converted",
        "treatment_sessions",
        "treatment_converted",
        z.alias("z_score"),
    ).withColumn(
        "p_value", erfc(F.abs(F.col("z_score")) / F.lit(2.0 ** 0.5))
    )


# --- Check SQL (DuckDB) over the raw feeds, as tests of the reports ------

BILLING_VARIANT_REVENUE_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
     o AS (SELECT DISTINCT * FROM shop_orders),
     v AS (SELECT * FROM pv
           WHERE pageview_url IN ('/billing', '/billing-2')
             AND created_at > TIMESTAMP '2012-09-10' AND created_at < TIMESTAMP '2012-11-10')
SELECT v.pageview_url AS billing_version_seen,
       CAST(COUNT(DISTINCT v.website_session_id) AS BIGINT) AS sessions,
       SUM(o.price_usd)::DOUBLE / COUNT(DISTINCT v.website_session_id) AS revenue_per_billing_page_seen
FROM v LEFT JOIN o ON o.website_session_id = v.website_session_id
GROUP BY 1
"""

BILLING_VARIANT_TRAFFIC_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews)
SELECT CAST(COUNT(*) AS BIGINT) AS billing_sessions_past_month
FROM pv
WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at BETWEEN TIMESTAMP '2012-10-27' AND TIMESTAMP '2012-11-27'
"""

BILLING_TEST_VALUE_SQL = f"""
WITH r AS ({BILLING_VARIANT_REVENUE_SQL}),
     t AS ({BILLING_VARIANT_TRAFFIC_SQL}),
     c AS (SELECT MAX(revenue_per_billing_page_seen) FILTER (WHERE billing_version_seen = '/billing') AS control_revenue,
                  MAX(revenue_per_billing_page_seen) FILTER (WHERE billing_version_seen = '/billing-2') AS treatment_revenue
           FROM r)
SELECT c.control_revenue, c.treatment_revenue,
       c.treatment_revenue - c.control_revenue AS lift,
       t.billing_sessions_past_month,
       (c.treatment_revenue - c.control_revenue) * t.billing_sessions_past_month AS test_value
FROM c, t
"""

FIRST_LANDER_PAGEVIEW_SQL = """
SELECT MIN(website_pageview_id) AS first_test_pv FROM website_pageviews WHERE pageview_url = '/lander-1'
"""

LANDER_TEST_LANDING_PAGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     pv AS (SELECT DISTINCT * FROM website_pageviews),
     start AS (SELECT MIN(website_pageview_id) AS first_pv FROM pv WHERE pageview_url = '/lander-1'),
     seg AS (SELECT website_session_id FROM s
             WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND created_at < TIMESTAMP '2012-07-28'),
     fp AS (SELECT pv.website_session_id, MIN(pv.website_pageview_id) AS min_pv
            FROM pv JOIN seg ON seg.website_session_id = pv.website_session_id, start
            WHERE pv.website_pageview_id >= start.first_pv
            GROUP BY 1)
SELECT fp.website_session_id, pv.pageview_url AS landing_page
FROM fp JOIN pv ON pv.website_pageview_id = fp.min_pv
WHERE pv.pageview_url IN ('/home', '/lander-1')
"""

LANDING_PAGE_CONVERSION_SQL = f"""
WITH lp AS ({LANDER_TEST_LANDING_PAGES_SQL}),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT lp.landing_page,
       CAST(COUNT(DISTINCT lp.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT lp.website_session_id) AS conv_rate
FROM lp LEFT JOIN o ON o.website_session_id = lp.website_session_id
GROUP BY 1
"""

LAST_HOME_CONTROL_SESSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     pv AS (SELECT DISTINCT * FROM website_pageviews)
SELECT MAX(s.website_session_id) AS most_recent_gsearch_nonbrand_home_pageview
FROM s
WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
  AND EXISTS (SELECT 1 FROM pv WHERE pv.website_session_id = s.website_session_id
                                 AND pv.pageview_url = '/home')
"""

SESSIONS_SINCE_LANDER_TEST_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     last AS ({LAST_HOME_CONTROL_SESSION_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS sessions_since_test
FROM s, last
WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand' AND s.created_at < TIMESTAMP '2012-11-27'
  AND s.website_session_id > last.most_recent_gsearch_nonbrand_home_pageview
"""

LANDER_TEST_INCREMENTAL_ORDERS_SQL = f"""
WITH c AS ({LANDING_PAGE_CONVERSION_SQL}),
     n AS ({SESSIONS_SINCE_LANDER_TEST_SQL}),
     l AS (SELECT MAX(conv_rate) FILTER (WHERE landing_page = '/lander-1')
                  - MAX(conv_rate) FILTER (WHERE landing_page = '/home') AS conv_lift
           FROM c)
SELECT l.conv_lift, n.sessions_since_test,
       l.conv_lift * n.sessions_since_test AS incremental_orders,
       l.conv_lift * n.sessions_since_test / 4.0 AS orders_per_month
FROM l, n
"""
