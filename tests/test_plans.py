"""Plan shape: reports stay on the JVM, filters reach the scan, and no
join pairs every row with every row."""

from __future__ import annotations

import pytest
from builders import frame
from compare import assert_rows_close, normalized
from pyspark.sql import functions as F

from shoplens.operators import visitors
from shoplens.plans import jobs, reporting
from shoplens.sources.readers import table_path
from shoplens.sources.schemas import KEYS

REPORTS = [
    "channel_conversion_by_quarter", "monthly_growth_trend", "session_facts", "channel_monthly_kpis",
    "bounce_rate_by_landing_page", "products_page_clickthrough", "order_facts", "product_monthly_kpis",
    "customer_value_summary", "cross_sell_pair_affinity", "billing_test_value",
    "lander_test_incremental_orders", "lander_funnel_click_rates", "ordered_funnel_by_landing_page",
    "page_transition_counts", "session_paths", "products_with_related_orders", "order_item_primary_flags",
    "data_quality_report", "approx_order_value_quantiles", "approx_distinct_users_by_month",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_pairing_join(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = _plan(jobs.top_traffic_sources(spark, tiny))
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at," in plan
    assert "ReadSchema: struct<website_session_id:bigint,created_at:timestamp_ntz,utm_source:string," in plan
    plan = _plan(jobs.billing_variant_revenue(spark, tiny))
    assert "In(pageview_url" in plan


@pytest.fixture
def small_skewed_joins(spark):
    """No broadcasts, and thresholds at which the test tables' hot session counts as skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.files.openCostInBytes": "0",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", [
    "lander_test_landing_pages", "landing_page_conversion", "lander_test_incremental_orders",
    "lander_test_significance", "lander_test_revenue", "lander_funnel_pageview_flags",
    "lander_funnel_session_flags", "lander_funnel_counts", "lander_funnel_click_rates", "data_quality_report",
])
def test_a_session_with_very_many_hits_is_split(spark, small, small_skewed_joins, scratch, name):
    # Several files, so that the session's hits come from several tasks.
    for feed in KEYS:
        rows = spark.read.parquet(table_path(small, feed))
        rows.repartition(8).write.parquet(table_path(scratch, feed))
    report = getattr(jobs, name)(spark, scratch)
    report.collect()
    assert "SortMergeJoin(skew=true)" in _plan(report)


def test_enriched_pageviews_split_a_session_with_very_many_hits(spark, small, small_skewed_joins):
    feeds = [spark.read.parquet(table_path(small, name)) for name in ("website_pageviews", "website_sessions")]
    enriched = visitors.enriched_pageviews(feeds[0].repartition(8), feeds[1])
    enriched.collect()
    assert "SortMergeJoin(skew=true)" in _plan(enriched)


def test_reporting_batch_writes_what_each_report_returns(spark, odd, scratch):
    out = {r["report"]: r["rows"] for r in reporting.run_reports(spark, odd, scratch).collect()}
    assert set(out) == set(reporting.REPORTS)
    for name, job in reporting.REPORTS.items():
        expected = normalized([tuple(r) for r in job(spark, odd).collect()])
        written = normalized([tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").collect()])
        assert out[name] == len(expected), name
        assert_rows_close(written, expected)


def test_reports_of_a_batch_do_not_compare_clean_rows_again(spark, odd, scratch):
    reporting.clean_feeds(spark, odd, scratch)
    plan = _plan(jobs.order_price_discount(spark, scratch))
    assert "HashAggregate" not in plan and "HashAggregate" in _plan(jobs.order_price_discount(spark, odd))


def test_a_failed_report_fails_the_batch(spark, tiny, scratch):
    def broken(spark, tables_dir):
        return spark.read.parquet(f"{tables_dir}/no_such_feed.parquet")

    chosen = {"orders_between": reporting.REPORTS["orders_between"], "broken": broken}
    with pytest.raises(Exception):
        reporting.run_reports(spark, tiny, scratch, chosen)


def test_clean_feeds_keep_the_order_of_ids(spark, scratch):
    rows = [{KEYS["website_pageviews"]: k, "website_session_id": k // 3} for k in range(500)]
    for name in KEYS:
        feed = frame(spark, name, rows + rows[:9] if name == "website_pageviews" else [])
        feed.write.parquet(table_path(f"{scratch}/feeds", name))
    reporting.clean_feeds(spark, f"{scratch}/feeds", f"{scratch}/clean")
    clean = spark.read.parquet(table_path(f"{scratch}/clean", "website_pageviews"))
    files = clean.select(F.input_file_name(), KEYS["website_pageviews"]).collect()
    ids = {}
    for file, key in files:
        ids.setdefault(file, []).append(key)
    assert all(keys == list(range(keys[0], keys[0] + len(keys))) for keys in ids.values())
    assert sorted(sum(ids.values(), [])) == list(range(500))
