"""Traffic reports: where visits come from and how well they convert.

Every report counts a visit once (repeated deliveries collapse on
``website_session_id``) and attributes orders to the visit that placed
them, whatever the order's own time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    CHANNEL_NAMES,
    OTHER_CHANNEL,
    channel_predicate,
    first_channel,
    period_columns,
    period_names,
    ratio,
    ts,
    zero_if_null_money,
)
from shoplens.operators.common import (
    PAGEVIEW,
    SESSION,
    session_orders,
    session_pageview_stats,
    unique,
)


def _sessions_with_orders(sessions: DataFrame, orders: DataFrame, attributes: Sequence[Column]) -> DataFrame:
    """Distinct sessions, reduced to derived ``attributes`` (periods,
    channel flags...), with their order count and revenue (0 if none).

    The attributes are computed before the de-duplication, so long text
    such as referers never enters a shuffle.
    """
    s = unique(sessions.select(SESSION, *attributes), SESSION)
    return (
        s.join(session_orders(orders), SESSION, "left")
        .withColumn("orders", F.coalesce("orders", F.lit(0).cast("bigint")))
    )


def top_traffic_sources(sessions: DataFrame, before: str = "2012-04-12") -> DataFrame:
    """Sessions created strictly before ``before`` counted by source,
    campaign and referrer; NULL is a group of its own; largest first, no
    limit."""
    keys = ["utm_source", "utm_campaign", "http_referer"]
    return (
        unique(
            sessions.where(F.col("created_at") < ts(before)).select(SESSION, *keys), SESSION
        )
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("number_of_sessions"))
        .orderBy(F.desc("number_of_sessions"), *[F.asc_nulls_first(k) for k in keys])
    )


def channel_conversion(
    sessions: DataFrame,
    orders: DataFrame,
    channels: Sequence[str] = CHANNEL_NAMES,
    grain: str = "quarter",
) -> DataFrame:
    """Session-to-order conversion rate of each marketing channel, by the
    session's quarter (or month).

    Channels are independent tests, so a session may count in none or two.
    ``<channel>_conv_rate`` is distinct orders of the channel's sessions
    over those sessions, NULL when the channel has no session.
    """
    flags = [channel_predicate(name).alias(f"__{name}") for name in channels]
    s = _sessions_with_orders(sessions, orders, [*period_columns(grain), *flags])
    aggs = []
    for name in channels:
        in_channel = F.col(f"__{name}")
        aggs.append(
            ratio(
                F.sum(F.when(in_channel, F.col("orders"))),
                F.count(F.when(in_channel, F.lit(1))),
            ).alias(f"{name}_conv_rate")
        )
    return s.groupBy(*period_names(grain)).agg(*aggs).orderBy(*period_names(grain))


def growth_trend(
    sessions: DataFrame, orders: DataFrame, grain: str = "month", distinct: bool = True
) -> DataFrame:
    """Volume and efficiency over the life of the business, by the
    session's month (or quarter): sessions, orders, conversion rate,
    revenue per order and per session.

    ``distinct=False`` gives the join-row form of the same report: a
    session with n > 1 orders counts n times as a session.  Both forms
    agree when no session placed more than one order.
    """
    s = _sessions_with_orders(sessions, orders, period_columns(grain))
    keys = period_names(grain)
    if distinct:
        session_count = F.count(F.lit(1))
    else:
        session_count = F.sum(F.greatest(F.col("orders"), F.lit(1).cast("bigint")))
    return (
        s.groupBy(*keys)
        .agg(
            session_count.alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .select(
            *keys,
            "sessions",
            "orders",
            ratio("orders", "sessions").alias("session_to_order_conv_rate"),
            ratio("revenue", "orders").alias("revenue_per_order"),
            ratio("revenue", "sessions").alias("revenue_per_session"),
        )
        .orderBy(*keys)
    )


def repeat_visitor_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion of first versus repeat visits per quarter and channel
    (first match, else 'other'): sessions, their distinct orders, revenue
    and conversion rate, by the session's quarter."""
    s = _sessions_with_orders(
        sessions,
        orders,
        [
            *period_columns("quarter"),
            first_channel().alias("channel"),
            F.col("is_repeat_session").alias("is_repeat_session"),
        ],
    )
    return (
        s.groupBy("year", "quarter", "channel", "is_repeat_session")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            zero_if_null_money(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("conv_rate", ratio("orders", "sessions"))
    )


def channel_revenue_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order's revenue credited to the channels of all the buyer's visits up
    to it: to the first visit's, to the last visit's and in equal shares.

    Visits and orders of a buyer pass once in time order, with running counts per
    channel, so an order never meets each of the visits before it.
    """
    channels = (*CHANNEL_NAMES, OTHER_CHANNEL)
    visits = sessions.where("user_id is not null").select(SESSION, "user_id", "created_at", first_channel().alias("channel"))
    placed = unique(orders.select("order_id", "user_id", "created_at", "price_usd"), "order_id")
    events = unique(visits, SESSION).unionByName(placed, allowMissingColumns=True)
    until = Window.partitionBy("user_id").orderBy("created_at", F.col("order_id").asc_nulls_first(), SESSION)
    until = until.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = [F.count(F.when(F.col("channel") == name, 1)).over(until).alias(name) for name in channels]
    first, last = F.first("channel", True).over(until), F.last("channel", True).over(until)
    credited = events.select("*", *seen, first.alias("first_channel"), last.alias("last_channel")).where("order_id is not null")
    each = [F.struct(F.lit(name).alias("channel"), F.col(name).alias("visits")) for name in channels]
    none = F.struct(F.lit("unknown").alias("channel"), F.col("first_channel").isNull().cast("long").alias("visits"))
    credited = credited.select(
        *period_columns("month"),
        "price_usd",
        F.coalesce("first_channel", F.lit("unknown")).alias("first_channel"),
        F.coalesce("last_channel", F.lit("unknown")).alias("last_channel"),
        F.greatest(sum(F.col(name) for name in channels), F.lit(1)).alias("all_visits"),
        F.inline(F.array(*each, none)),
    ).where("visits > 0")

    def whole(column: str) -> Column:
        total = F.sum(F.when(F.col(column) == F.col("channel"), F.col("price_usd")))
        return F.coalesce(total, F.lit(0)).cast("decimal(22,2)")

    share = F.col("price_usd").cast("double") * F.col("visits") / F.col("all_visits")
    return credited.groupBy("year", "month", "channel").agg(
        whole("first_channel").alias("first_visit_revenue"),
        whole("last_channel").alias("last_visit_revenue"),
        F.sum(share).alias("shared_revenue"),
    )


def page_views(pageviews: DataFrame, url: str = "/products") -> DataFrame:
    """Every distinct view of one page (exact URL), with its session and
    time."""
    return unique(
        pageviews.where(F.col("pageview_url") == F.lit(url)).select(
            SESSION, PAGEVIEW, F.col("created_at").alias("saw_product_page_at")
        ),
        PAGEVIEW,
    )


def page_clickthrough(pageviews: DataFrame, orders: DataFrame, url: str = "/products") -> DataFrame:
    """By month of the view: sessions that saw the page, those with any
    later pageview, and their orders.

    "Later" means a larger pageview id than the session's first view of the
    page that month; comparing with the session's largest id replaces the
    quadratic self-join on ``id > id``.
    """
    views = (
        page_views(pageviews, url)
        .groupBy(
            F.year("saw_product_page_at").cast("int").alias("year"),
            F.month("saw_product_page_at").cast("int").alias("month"),
            SESSION,
        )
        .agg(F.min(PAGEVIEW).alias("first_view"))
    )
    last_hit = (
        unique(pageviews.select(PAGEVIEW, SESSION), PAGEVIEW)
        .groupBy(SESSION)
        .agg(F.max(PAGEVIEW).alias("last_hit"))
    )
    per_session = views.join(last_hit, SESSION, "left").join(
        session_orders(orders).select(SESSION, "orders"), SESSION, "left"
    )
    return (
        per_session.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("sessions_to_product_page"),
            F.count_if(F.col("last_hit") > F.col("first_view")).alias("clicked_to_next_page"),
            F.coalesce(F.sum("orders"), F.lit(0).cast("bigint")).alias("orders"),
        )
        .select(
            "year",
            "month",
            "sessions_to_product_page",
            "clicked_to_next_page",
            ratio("clicked_to_next_page", "sessions_to_product_page").alias("clickthrough_rate"),
            "orders",
            ratio("orders", "sessions_to_product_page").alias("products_to_order_rate"),
        )
    )


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct session: channel, pageview count, landing and
    exit page, orders and revenue.  Hits and orders of unknown sessions are
    ignored."""
    s = unique(
        sessions.select(
            SESSION, "created_at", "user_id", "device_type", first_channel().alias("channel")
        ),
        SESSION,
    )
    pv = session_pageview_stats(pageviews).select(SESSION, "pageviews", "landing_page", "exit_page")
    return (
        s.join(pv, SESSION, "left")
        .join(session_orders(orders), SESSION, "left")
        .select(
            SESSION,
            "created_at",
            "user_id",
            "device_type",
            "channel",
            F.coalesce("pageviews", F.lit(0).cast("bigint")).alias("pageviews"),
            "landing_page",
            "exit_page",
            F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
            zero_if_null_money(F.col("revenue")).alias("revenue"),
        )
    )


def channel_monthly_kpis(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month and channel (first match, else 'other'): sessions, orders,
    revenue, conversion rate and revenue per session."""
    s = _sessions_with_orders(
        sessions, orders, [*period_columns("month"), first_channel().alias("channel")]
    )
    return (
        s.groupBy("year", "month", "channel")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("orders").alias("orders"),
            zero_if_null_money(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "year",
            "month",
            "channel",
            "sessions",
            "orders",
            "revenue",
            ratio("orders", "sessions").alias("conv_rate"),
            ratio("revenue", "sessions").alias("revenue_per_session"),
        )
    )


def bounce_rate_by_landing_page(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Monthly sessions and one-page (bounced) sessions per landing page,
    for sessions with at least one pageview."""
    s = unique(sessions.select(SESSION, *period_columns("month")), SESSION)
    pv = session_pageview_stats(pageviews).select(SESSION, "pageviews", "landing_page")
    return (
        s.join(pv, SESSION, "inner")
        .groupBy("year", "month", "landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("pageviews") == 1).alias("bounced_sessions"),
        )
        .withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
    )


def top_sessions_by_pageviews(pageviews: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` sessions with the most distinct pageviews (ties: smaller
    session id first), to spot robots and stuck sessions.

    Distinct URLs are counted in two aggregation steps, (session, URL) then
    session, so neither step needs a distinct aggregate over a hot session.
    """
    pv = unique(pageviews.select(PAGEVIEW, SESSION, "pageview_url", "created_at"), PAGEVIEW)
    per_url = pv.groupBy(SESSION, "pageview_url").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return (
        per_url.groupBy(SESSION)
        .agg(
            F.sum("n").alias("pageviews"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("pageview_url").alias("distinct_urls"),
        )
        .orderBy(F.desc("pageviews"), F.asc(SESSION))
        .limit(n)
    )


# --- Check SQL (DuckDB) over the raw feeds, as tests of the reports ------
# Each statement spells out the plain relational form (fan-out joins, distinct
# counts) so that the aggregation-first plans above are checked against it.

TOP_TRAFFIC_SOURCES_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions)
SELECT utm_source, utm_campaign, http_referer,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS number_of_sessions
FROM s
WHERE created_at < TIMESTAMP '2012-04-12 00:00:00'
GROUP BY utm_source, utm_campaign, http_referer
ORDER BY number_of_sessions DESC
"""

PRODUCTS_PAGE_VIEWS_SQL = """
SELECT DISTINCT website_session_id, website_pageview_id, created_at AS saw_product_page_at
FROM website_pageviews
WHERE pageview_url = '/products'
"""

PRODUCTS_PAGE_CLICKTHROUGH_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews),
     o AS (SELECT DISTINCT * FROM shop_orders),
     first_view AS (
       SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
              website_session_id, MIN(website_pageview_id) AS first_id
       FROM pv WHERE pageview_url = '/products' GROUP BY 1, 2, 3),
     clicked AS (
       SELECT DISTINCT f.year, f.month, f.website_session_id
       FROM first_view f JOIN pv ON pv.website_session_id = f.website_session_id
                                AND pv.website_pageview_id > f.first_id)
SELECT f.year, f.month,
       CAST(COUNT(DISTINCT f.website_session_id) AS BIGINT) AS sessions_to_product_page,
       CAST(COUNT(DISTINCT c.website_session_id) AS BIGINT) AS clicked_to_next_page,
       COUNT(DISTINCT c.website_session_id)::DOUBLE / COUNT(DISTINCT f.website_session_id) AS clickthrough_rate,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT f.website_session_id) AS products_to_order_rate
FROM first_view f
LEFT JOIN clicked c ON c.year = f.year AND c.month = f.month AND c.website_session_id = f.website_session_id
LEFT JOIN o ON o.website_session_id = f.website_session_id
GROUP BY 1, 2
"""

SESSION_FACTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     pv AS (SELECT DISTINCT * FROM website_pageviews),
     o AS (SELECT DISTINCT * FROM shop_orders),
     pvs AS (SELECT website_session_id, COUNT(*) AS pageviews,
                    arg_min_null(pageview_url, website_pageview_id) AS landing_page,
                    arg_max_null(pageview_url, website_pageview_id) AS exit_page
             FROM pv GROUP BY 1),
     os AS (SELECT website_session_id, COUNT(*) AS orders, SUM(price_usd) AS revenue
            FROM o WHERE website_session_id IS NOT NULL GROUP BY 1)
SELECT s.website_session_id, s.created_at, s.user_id, s.device_type,
       CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
            WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'brand_search'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
            ELSE 'other' END AS channel,
       CAST(COALESCE(pvs.pageviews, 0) AS BIGINT) AS pageviews,
       pvs.landing_page, pvs.exit_page,
       CAST(COALESCE(os.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(os.revenue, 0) AS DECIMAL(22, 2)) AS revenue
FROM s LEFT JOIN pvs ON pvs.website_session_id = s.website_session_id
       LEFT JOIN os ON os.website_session_id = s.website_session_id
"""

CHANNEL_MONTHLY_KPIS_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     o AS (SELECT DISTINCT * FROM shop_orders),
     sc AS (SELECT website_session_id, created_at,
              CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
                   WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
                   WHEN utm_campaign = 'brand' THEN 'brand_search'
                   WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
                   WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
                   ELSE 'other' END AS channel
            FROM s)
SELECT CAST(year(sc.created_at) AS INTEGER) AS year, CAST(month(sc.created_at) AS INTEGER) AS month,
       sc.channel,
       CAST(COUNT(DISTINCT sc.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(22, 2)) AS revenue,
       COUNT(DISTINCT o.order_id)::DOUBLE / COUNT(DISTINCT sc.website_session_id) AS conv_rate,
       COALESCE(SUM(o.price_usd), 0)::DOUBLE / COUNT(DISTINCT sc.website_session_id) AS revenue_per_session
FROM sc LEFT JOIN o ON o.website_session_id = sc.website_session_id
GROUP BY 1, 2, 3
"""

BOUNCE_RATE_BY_LANDING_PAGE_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     pv AS (SELECT DISTINCT * FROM website_pageviews),
     pvs AS (SELECT website_session_id, COUNT(*) AS n,
                    arg_min_null(pageview_url, website_pageview_id) AS landing_page
             FROM pv GROUP BY 1)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
       pvs.landing_page,
       CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE pvs.n = 1) AS BIGINT) AS bounced_sessions,
       (COUNT(*) FILTER (WHERE pvs.n = 1))::DOUBLE / COUNT(*) AS bounce_rate
FROM s JOIN pvs ON pvs.website_session_id = s.website_session_id
GROUP BY 1, 2, 3
"""

TOP_SESSIONS_BY_PAGEVIEWS_SQL = """
WITH pv AS (SELECT DISTINCT * FROM website_pageviews)
SELECT website_session_id,
       CAST(COUNT(*) AS BIGINT) AS pageviews,
       MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       CAST(COUNT(DISTINCT pageview_url) AS BIGINT) AS distinct_urls
FROM pv
GROUP BY 1
ORDER BY pageviews DESC, website_session_id
LIMIT 100
"""

REPEAT_VISITOR_CONVERSION_SQL = """
WITH s AS (SELECT DISTINCT * FROM website_sessions),
     o AS (SELECT DISTINCT * FROM shop_orders)
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(quarter(s.created_at) AS INTEGER) AS quarter,
       CASE WHEN utm_source = 'gsearch' AND utm_campaign = 'nonbrand' THEN 'gsearch_nonbrand'
            WHEN utm_source = 'bsearch' AND utm_campaign = 'nonbrand' THEN 'bsearch_nonbrand'
            WHEN utm_campaign = 'brand' THEN 'brand_search'
            WHEN utm_source IS NULL AND http_referer IS NOT NULL THEN 'organic_search'
            WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
            ELSE 'other' END AS channel,
       s.is_repeat_session,
       CAST(COUNT(DISTINCT s.website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(o.order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.price_usd), 0) AS DECIMAL(22, 2)) AS revenue,
       COUNT(o.order_id)::DOUBLE / COUNT(DISTINCT s.website_session_id) AS conv_rate
FROM s LEFT JOIN o ON o.website_session_id = s.website_session_id
GROUP BY 1, 2, 3, 4
"""
