"""Nightly reporting batch: the standing reports, written as tables.

One entry point runs each sales, traffic, experiment, funnel and document
report on the same folder of feeds, writes each as a Parquet table named
after it and returns one row per report with its row count, counted from
the written table.  Reports are submitted from a few threads at once so
that Spark can overlap their jobs; any failed report fails the run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.common import without_repeats
from shoplens.plans import jobs
from shoplens.sources.readers import new_run_dir, read_feed, table_path
from shoplens.sources.schemas import KEYS

Job = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Job] = {
    # sales
    "order_lines_with_refunds": jobs.order_lines_with_refunds,
    "high_value_customers": jobs.high_value_customers,
    "product_revenue_margin_monthly": jobs.product_revenue_margin_monthly,
    "product_refund_rates": jobs.product_refund_rates,
    "cross_sell_pairs": jobs.cross_sell_pairs,
    "cross_sell_matrix": jobs.cross_sell_matrix,
    "order_facts": jobs.order_facts,
    "product_monthly_kpis": jobs.product_monthly_kpis,
    "customer_value_summary": jobs.customer_value_summary,
    "cross_sell_pair_affinity": jobs.cross_sell_pair_affinity,
    # traffic
    "top_traffic_sources": jobs.top_traffic_sources,
    "channel_conversion_by_quarter": jobs.channel_conversion_by_quarter,
    "monthly_growth_trend": jobs.monthly_growth_trend,
    "products_page_views": jobs.products_page_views,
    "products_page_clickthrough": jobs.products_page_clickthrough,
    "session_facts": jobs.session_facts,
    "channel_monthly_kpis": jobs.channel_monthly_kpis,
    "bounce_rate_by_landing_page": jobs.bounce_rate_by_landing_page,
    "page_transition_counts": jobs.page_transition_counts,
    "top_sessions_by_pageviews": jobs.top_sessions_by_pageviews,
    # experiments
    "billing_variant_revenue": jobs.billing_variant_revenue,
    "billing_variant_traffic": jobs.billing_variant_traffic,
    "billing_test_value": jobs.billing_test_value,
    "first_lander_pageview": jobs.first_lander_pageview,
    "lander_test_landing_pages": jobs.lander_test_landing_pages,
    "landing_page_conversion": jobs.landing_page_conversion,
    "last_home_control_session": jobs.last_home_control_session,
    "sessions_since_lander_test": jobs.sessions_since_lander_test,
    "lander_test_incremental_orders": jobs.lander_test_incremental_orders,
    "lander_test_significance": jobs.lander_test_significance,
    # funnels
    "lander_funnel_pageview_flags": jobs.lander_funnel_pageview_flags,
    "lander_funnel_session_flags": jobs.lander_funnel_session_flags,
    "lander_funnel_counts": jobs.lander_funnel_counts,
    "lander_funnel_click_rates": jobs.lander_funnel_click_rates,
    "ordered_funnel_by_landing_page": jobs.ordered_funnel_by_landing_page,
    "session_paths": jobs.session_paths,
    # documents
    "orders_between": jobs.orders_between,
    "distinct_utm_sources": jobs.distinct_utm_sources,
    "orders_for_primary_products": jobs.orders_for_primary_products,
    "product_order_costs": jobs.product_order_costs,
    "desktop_gsearch_nonbrand_sessions": jobs.desktop_gsearch_nonbrand_sessions,
    "basket_size_revenue": jobs.basket_size_revenue,
    "products_with_related_orders": jobs.products_with_related_orders,
    "orders_by_primary_product_since": jobs.orders_by_primary_product_since,
    "product_margin_ranking": jobs.product_margin_ranking,
    "sessions_by_utm_source": jobs.sessions_by_utm_source,
    "order_price_discount": jobs.order_price_discount,
    "order_item_primary_flags": jobs.order_item_primary_flags,
}


def clean_feeds(spark: SparkSession, tables_dir: str, target_dir: str) -> None:
    """Write every feed without its repeated rows, for all reports of a run.

    Rows are in the order of their ids, as they arrived.  So the hits of a visit
    are together, and the reports reduce them before anything moves.
    """

    def write(name: str) -> None:
        feed = without_repeats(read_feed(spark, tables_dir, name), KEYS[name])
        feed = feed.repartitionByRange(KEYS[name]).sortWithinPartitions(KEYS[name])
        feed.write.mode("errorifexists").parquet(table_path(target_dir, name))

    with ThreadPoolExecutor(max_workers=len(KEYS)) as pool:
        list(pool.map(write, KEYS))


def run_reports(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str,
    reports: dict[str, Job] | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write every report under ``target_dir/<name>`` and return
    ``report, rows`` counted from the written tables.  Each raw feed is read
    and freed of repeated rows once; the reports share the clean copies."""
    chosen = reports or REPORTS
    feeds_dir = new_run_dir(spark, "clean-feeds")
    clean_feeds(spark, tables_dir, feeds_dir)
    root = target_dir.rstrip("/")

    def write(name: str) -> str:
        chosen[name](spark, feeds_dir).write.mode("errorifexists").parquet(f"{root}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(write, name) for name in chosen]
        for future in futures:
            future.result()
    parts = [
        spark.read.parquet(f"{root}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "rows")
        for name in chosen
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def shop_reporting_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly batch into a fresh folder under the session's
    ``spark.checkpoint.dir``."""
    return run_reports(spark, tables_dir, new_run_dir(spark, "reports"))
