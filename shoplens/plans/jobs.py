"""Ready-made jobs: read a folder of feeds and run one report.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per feed (``website_sessions.parquet`` and so on), and
returns the report as a lazy DataFrame with the standard parameters of
that report.  Jobs that write tables put them under a fresh folder inside
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import (
    documents,
    experiments,
    funnels,
    models,
    paths,
    quality,
    sales,
    sketches,
    traffic,
    visitors,
)
from shoplens.sources import layout, loading, merge
from shoplens.sources.readers import new_run_dir, read_feed
from shoplens.streaming import feeds


# --- traffic -----------------------------------------------------------------


def top_traffic_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions before 2012-04-12 by source, campaign and referrer."""
    return traffic.top_traffic_sources(read_feed(spark, tables_dir, "website_sessions"))


def channel_conversion_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly conversion rate of the five marketing channels."""
    return traffic.channel_conversion(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )


def monthly_growth_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sessions, orders and revenue ratios."""
    return traffic.growth_trend(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )


def quarterly_growth_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly sessions, orders and revenue ratios."""
    return traffic.growth_trend(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders"), "quarter"
    )


def channel_revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue by the channels of the buyers' visits."""
    return traffic.channel_revenue_attribution(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )


def order_primary_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The primary item of each order, with its buyer."""
    return sales.order_primary_items(read_feed(spark, tables_dir, "shop_orders"), read_feed(spark, tables_dir, "order_items"))


def repeat_visitor_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion of first versus repeat visits per quarter and channel."""
    return traffic.repeat_visitor_conversion(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )


def products_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every view of the /products page."""
    return traffic.page_views(read_feed(spark, tables_dir, "website_pageviews"))


def products_page_clickthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly clickthrough from /products and the orders that followed."""
    return traffic.page_clickthrough(
        read_feed(spark, tables_dir, "website_pageviews"), read_feed(spark, tables_dir, "shop_orders")
    )


def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session with channel, pages, orders and revenue."""
    return traffic.session_facts(
        read_feed(spark, tables_dir, "website_sessions"),
        read_feed(spark, tables_dir, "website_pageviews"),
        read_feed(spark, tables_dir, "shop_orders"),
    )


def channel_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sessions, orders and revenue per channel."""
    return traffic.channel_monthly_kpis(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )


def bounce_rate_by_landing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly bounce rate per landing page."""
    return traffic.bounce_rate_by_landing_page(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "website_pageviews")
    )


def visitor_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return visits and purchases by month since a visitor's first visit."""
    return visitors.cohort_retention(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )


def top_sessions_by_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 sessions with the most pageviews."""
    return traffic.top_sessions_by_pageviews(read_feed(spark, tables_dir, "website_pageviews"))


# --- sales -------------------------------------------------------------------


def order_lines_with_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with product name and refund amount."""
    return sales.order_lines_with_refunds(
        read_feed(spark, tables_dir, "shop_orders"),
        read_feed(spark, tables_dir, "order_items"),
        read_feed(spark, tables_dir, "products"),
        read_feed(spark, tables_dir, "order_item_refunds"),
    )


def high_value_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users spending over $90 and users refunded over $40."""
    return sales.high_value_customers(
        read_feed(spark, tables_dir, "shop_orders"), read_feed(spark, tables_dir, "order_item_refunds")
    )


def product_revenue_margin_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and margin of the four products, with totals."""
    return sales.product_revenue_margin(read_feed(spark, tables_dir, "order_items"))


def product_refund_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly refund rates per product in the second halves of 2013 and 2014."""
    return sales.product_refund_rates(
        read_feed(spark, tables_dir, "order_items"), read_feed(spark, tables_dir, "order_item_refunds")
    )


def cross_sell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders after 2014-12-05 with each cross-sell line."""
    return sales.cross_sell_pairs(
        read_feed(spark, tables_dir, "shop_orders"), read_feed(spark, tables_dir, "order_items")
    )


def cross_sell_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-sell counts and rates per primary product after 2014-12-05."""
    return sales.cross_sell_matrix(cross_sell_pairs(spark, tables_dir))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with lines, margin, refunds and net revenue."""
    return sales.order_facts(
        read_feed(spark, tables_dir, "shop_orders"),
        read_feed(spark, tables_dir, "order_items"),
        read_feed(spark, tables_dir, "order_item_refunds"),
    )


def product_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and month of sale: lines, revenue, margin and refunds."""
    return sales.product_monthly_kpis(
        read_feed(spark, tables_dir, "order_items"),
        read_feed(spark, tables_dir, "order_item_refunds"),
        read_feed(spark, tables_dir, "products"),
    )


def customer_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: orders, spend, refunds, net spend and visits."""
    return sales.customer_value_summary(
        read_feed(spark, tables_dir, "shop_orders"),
        read_feed(spark, tables_dir, "order_item_refunds"),
        read_feed(spark, tables_dir, "website_sessions"),
    )


def cross_sell_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of product pairs bought together."""
    return sales.cross_sell_pair_affinity(read_feed(spark, tables_dir, "order_items"))


# --- document views ----------------------------------------------------------


def orders_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders from 2012-03-19 up to, not including, 2012-03-25."""
    return documents.orders_between(read_feed(spark, tables_dir, "shop_orders"))


def distinct_utm_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct traffic sources, NULL included."""
    return documents.distinct_values(read_feed(spark, tables_dir, "website_sessions"), "utm_source")


def orders_for_primary_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose primary product is 1 or 2."""
    return documents.orders_for_products(read_feed(spark, tables_dir, "shop_orders"))


def product_order_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, price and cost of the orders of primary product 4."""
    return documents.order_costs(read_feed(spark, tables_dir, "shop_orders"))


def desktop_gsearch_nonbrand_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desktop sessions from gsearch nonbrand ads."""
    return documents.segment_sessions(read_feed(spark, tables_dir, "website_sessions"))


def basket_size_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of product-1 orders by number of items."""
    return documents.revenue_by_basket_size(read_feed(spark, tables_dir, "shop_orders"))


def products_with_related_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product with the nested list of its orders."""
    return documents.products_with_orders(
        read_feed(spark, tables_dir, "products"), read_feed(spark, tables_dir, "shop_orders")
    )


def orders_by_primary_product_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per primary product from 2012-03-20 on."""
    return documents.orders_by_primary_product(read_feed(spark, tables_dir, "shop_orders"))


def product_margin_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and margin per product, highest margin first."""
    return documents.product_margin_ranking(read_feed(spark, tables_dir, "order_items"))


def sessions_by_utm_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per traffic source, largest first."""
    return documents.sessions_by_source(read_feed(spark, tables_dir, "website_sessions"))


def order_price_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order prices before and after a 10% discount above $48."""
    return documents.conditional_discount(read_feed(spark, tables_dir, "shop_orders"))


def order_item_primary_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the primary flags of all its lines, nested."""
    return documents.order_item_flags(
        read_feed(spark, tables_dir, "shop_orders"), read_feed(spark, tables_dir, "order_items")
    )


# --- experiments -------------------------------------------------------------


def billing_variant_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and revenue per view of the old and new billing pages."""
    return experiments.variant_revenue(
        read_feed(spark, tables_dir, "website_pageviews"), read_feed(spark, tables_dir, "shop_orders")
    )


def billing_variant_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing-page views from 2012-10-27 to 2012-11-27."""
    return experiments.variant_traffic(read_feed(spark, tables_dir, "website_pageviews"))


def billing_test_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue lift of the new billing page and its value over a month."""
    return experiments.variant_lift_value(
        billing_variant_revenue(spark, tables_dir), billing_variant_traffic(spark, tables_dir)
    )


def first_lander_pageview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First pageview of the new landing page."""
    return experiments.first_variant_pageview(read_feed(spark, tables_dir, "website_pageviews"))


def lander_test_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing page of each gsearch nonbrand session in the landing-page test."""
    pageviews = read_feed(spark, tables_dir, "website_pageviews")
    return experiments.session_landing_pages(
        read_feed(spark, tables_dir, "website_sessions"),
        pageviews,
        experiments.first_variant_pageview(pageviews),
    )


def landing_page_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, orders and conversion per landing page of the test."""
    return experiments.landing_page_conversion(
        lander_test_landing_pages(spark, tables_dir), read_feed(spark, tables_dir, "shop_orders")
    )


def last_home_control_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest gsearch nonbrand session before 2012-11-27 that saw /home."""
    return experiments.last_control_session(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "website_pageviews")
    )


def sessions_since_lander_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gsearch nonbrand sessions after the last one sent to /home."""
    return experiments.sessions_since_test(
        read_feed(spark, tables_dir, "website_sessions"), last_home_control_session(spark, tables_dir)
    )


def lander_test_incremental_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra orders from the new landing page since the test."""
    return experiments.incremental_orders(
        landing_page_conversion(spark, tables_dir), sessions_since_lander_test(spark, tables_dir)
    )


def lander_test_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra revenue from the new landing page since the test."""
    return experiments.incremental_revenue(
        lander_test_incremental_orders(spark, tables_dir),
        experiments.later_sessions(
            read_feed(spark, tables_dir, "website_sessions"), last_home_control_session(spark, tables_dir)
        ),
        read_feed(spark, tables_dir, "shop_orders"),
    )


def lander_test_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z-test of the landing-page test."""
    return experiments.two_proportion_test(
        lander_test_landing_pages(spark, tables_dir), read_feed(spark, tables_dir, "shop_orders")
    )


# --- funnels -----------------------------------------------------------------


def lander_funnel_pageview_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel-page flags of each pageview of the landing-page test."""
    return funnels.pageview_step_flags(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "website_pageviews")
    )


def lander_funnel_session_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel pages each test session reached."""
    return funnels.session_funnel_flags(lander_funnel_pageview_flags(spark, tables_dir))


def lander_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching each funnel step, by entry page."""
    return funnels.funnel_counts(lander_funnel_session_flags(spark, tables_dir))


def lander_funnel_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-to-step click rates of the test funnel."""
    return funnels.funnel_click_rates(lander_funnel_counts(spark, tables_dir))


def ordered_funnel_by_landing_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ordered funnel per landing page."""
    return funnels.ordered_funnel_by_landing_page(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "website_pageviews")
    )


def ordered_funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ordered funnel per marketing channel."""
    return funnels.ordered_funnel_by_channel(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "website_pageviews")
    )


# --- click paths -------------------------------------------------------------


def session_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's click path as an ordered list of URLs."""
    return paths.session_paths(read_feed(spark, tables_dir, "website_pageviews"))


def session_path_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's click path as ordered parts of bounded size."""
    return paths.session_path_parts(read_feed(spark, tables_dir, "website_pageviews"))


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct page-to-page transitions within sessions."""
    return paths.page_transition_counts(read_feed(spark, tables_dir, "website_pageviews"))


def page_conversion_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of reaching the thank-you page from each page."""
    return paths.page_conversion_probability(
        read_feed(spark, tables_dir, "website_pageviews"), new_run_dir(spark, "page_conversion_probability")
    )


# --- loading and table layout -----------------------------------------------


def load_website_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sessions table, one row per session."""
    return loading.load_website_sessions(spark, tables_dir, new_run_dir(spark, "load"))


def load_website_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pageviews table; hits of unknown sessions quarantined."""
    return loading.load_website_pageviews(spark, tables_dir, new_run_dir(spark, "load"))


def load_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders table, one row per order."""
    return loading.load_shop_orders(spark, tables_dir, new_run_dir(spark, "load"))


def load_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean order lines table; lines of unknown orders quarantined."""
    return loading.load_order_items(spark, tables_dir, new_run_dir(spark, "load"))


def load_order_item_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean refunds table; refunds without a matching line quarantined."""
    return loading.load_order_item_refunds(spark, tables_dir, new_run_dir(spark, "load"))


def load_shop_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all six feeds; rows read, written and quarantined per table."""
    return loading.load_shop_tables(spark, tables_dir, new_run_dir(spark, "load"))


# Bytes of input per bucket; the bucket count follows the table's size, up to the
# number that Spark allows unless spark.sql.sources.bucketing.maxBuckets is raised.
BYTES_PER_BUCKET = 256 * 1024**2
MAX_BUCKETS = 100_000
# Bytes of input per task that writes; sorting them takes some 12 times as much memory.
BYTES_PER_WRITER = 16 * 1024**2


def _input_bytes(spark: SparkSession, path: str) -> int:
    """Size of a table's files, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def write_clustered_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pageviews, and sessions with the same clustering, bucketed on
    the session id and partitioned by month; sessions with very many hits
    take several buckets.  Returns the pageviews table as read back."""
    out = new_run_dir(spark, "clustered")
    size = _input_bytes(spark, f"{tables_dir.rstrip('/')}/website_pageviews.parquet")
    buckets = min(size // BYTES_PER_BUCKET + 1, MAX_BUCKETS)
    writers = max(4, -(-size // (buckets * BYTES_PER_WRITER)))
    pageviews = read_feed(spark, tables_dir, "website_pageviews").distinct()
    sessions = read_feed(spark, tables_dir, "website_sessions").distinct()
    hot = layout.hot_keys(pageviews, "website_session_id", buckets)
    # Fewer rows than buckets; both tables must use the same ones.
    hot = spark.createDataFrame(hot.collect(), hot.schema)
    with ThreadPoolExecutor(max_workers=2) as pool:
        session_table = pool.submit(
            layout.write_clustered,
            sessions, f"{out}/website_sessions", "website_session_id", buckets, "created_at",
            write_spread=writers, hot=hot, repeat_hot=True,
        )
        table = layout.write_clustered(
            pageviews,
            f"{out}/website_pageviews",
            "website_session_id",
            buckets,
            "created_at",
            sort_cols=("website_pageview_id",),
            write_spread=writers,
            hot=hot,
        )
        session_table.result()
    return table.select("website_pageview_id", "created_at", "website_session_id", "pageview_url")


def write_enriched_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pageviews with their visit's fields; the table as read back."""
    pageviews, sessions = (read_feed(spark, tables_dir, name) for name in ("website_pageviews", "website_sessions"))
    enriched = visitors.enriched_pageviews(pageviews, sessions)
    path = new_run_dir(spark, "enriched-pageviews")
    enriched.write.parquet(path)
    return spark.read.schema(enriched.schema).parquet(path)


def merge_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the order feed into an empty orders table, then apply the
    same delivery again (a no-op); returns the table."""
    target = new_run_dir(spark, "orders_table")
    delivery = read_feed(spark, tables_dir, "shop_orders")
    merge.merge_orders(spark, target, delivery)
    merge.merge_orders(spark, target, delivery)
    return merge.read_orders_table(spark, target)


# --- streaming ---------------------------------------------------------------
# The feeds of a folder are read as streams (each file name is its feed's
# name) and processed to the end; targets and checkpoints go to a fresh run
# folder, so running the stream again there would only pick up new files.


def _stream(spark: SparkSession, tables_dir: str, job, feed_names: tuple[str, ...], name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    return job(
        spark,
        {feed: tables_dir for feed in feed_names},
        f"{run}/table",
        f"{run}/checkpoint",
        file_globs={feed: f"{feed}.parquet" for feed in feed_names},
    )


def stream_sessions_by_channel_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live new sessions per hour and channel."""
    return _stream(
        spark, tables_dir, feeds.sessions_by_channel_hourly, ("website_sessions",),
        "stream_sessions_by_channel_hourly",
    )


def stream_orders_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily orders, items, revenue and margin."""
    return _stream(
        spark, tables_dir, feeds.orders_revenue_daily, ("shop_orders",), "stream_orders_revenue_daily"
    )


def stream_daily_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live daily conversion per channel from the session and order feeds."""
    return _stream(
        spark, tables_dir, feeds.daily_conversion, ("website_sessions", "shop_orders"),
        "stream_daily_conversion",
    )


def stream_pageviews_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each distinct pageview once to a table."""
    return _stream(
        spark, tables_dir, feeds.pageviews_to_table, ("website_pageviews",), "stream_pageviews_to_table"
    )


def stream_abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live list of visits that reached the cart but placed no order."""
    return _stream(
        spark, tables_dir, feeds.abandoned_carts,
        ("website_sessions", "website_pageviews", "shop_orders"), "stream_abandoned_carts",
    )


def incremental_session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session facts maintained from the three feeds as streams."""
    return _stream(
        spark, tables_dir, feeds.session_facts_table,
        ("website_sessions", "website_pageviews", "shop_orders"), "incremental_session_facts",
    )


# --- sketches, quality and models -------------------------------------------


def approx_distinct_users_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sessions and estimated distinct visitors."""
    return sketches.approx_distinct_users_by_month(read_feed(spark, tables_dir, "website_sessions"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per product."""
    return sketches.approx_order_value_quantiles(read_feed(spark, tables_dir, "shop_orders"))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, repeats and orphans per feed."""
    return quality.data_quality_report(
        *[read_feed(spark, tables_dir, name) for name in loading.FEEDS]
    )


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose recorded totals disagree with their lines or refunds."""
    return quality.reconcile_orders(
        *[read_feed(spark, tables_dir, name) for name in ("shop_orders", "order_items", "order_item_refunds")]
    )


def session_conversion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned probability that a session places an order."""
    return models.session_conversion_model(
        read_feed(spark, tables_dir, "website_sessions"),
        read_feed(spark, tables_dir, "website_pageviews"),
        read_feed(spark, tables_dir, "shop_orders"),
    )


def refund_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned probability that an order line is refunded."""
    return models.refund_risk_model(
        read_feed(spark, tables_dir, "order_items"), read_feed(spark, tables_dir, "order_item_refunds")
    )


def customer_rfm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers segmented by recency, frequency and value."""
    return models.customer_rfm_clusters(
        read_feed(spark, tables_dir, "shop_orders"), read_feed(spark, tables_dir, "order_item_refunds")
    )


def forecast_monthly_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months of sessions and orders per channel."""
    return models.forecast_monthly_sessions(
        read_feed(spark, tables_dir, "website_sessions"), read_feed(spark, tables_dir, "shop_orders")
    )
