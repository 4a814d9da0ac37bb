"""Loading, layout, upserts and streaming restarts.

Where a test needs several delivery files it splits the real feed into
consecutive parts in a scratch folder; the rows themselves are unchanged.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from shoplens.plans import jobs
from shoplens.sources import layout, loading, merge
from shoplens.sources.readers import SchemaMismatchError, read_feed


def _split_feed(tables_dir: str, name: str, out_dir: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` consecutive files, in delivery order."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_a_feed_with_other_columns_is_rejected(spark, tiny, scratch):
    # A made-up delivery whose columns differ from the declared schema.
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([(1, "x")], "website_session_id bigint, note string").write.parquet(
        os.path.join(bad, "website_sessions.parquet")
    )
    with pytest.raises(SchemaMismatchError):
        read_feed(spark, bad, "website_sessions")
    with pytest.raises(Exception):
        loading.load_shop_tables(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"))


def test_one_bad_file_among_good_ones_is_rejected(spark, tiny, scratch):
    # A made-up delivery: the second file lacks the price and has another name for the buyer.
    path = os.path.join(scratch, "mixed", "shop_orders.parquet")
    good = read_feed(spark, tiny, "shop_orders")
    good.coalesce(1).write.parquet(path)
    assert read_feed(spark, os.path.dirname(path), "shop_orders").count() == good.count()
    good.drop("price_usd").withColumnRenamed("user_id", "buyer").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        loading.load_shop_orders(spark, os.path.dirname(path), os.path.join(scratch, "out"))
    assert not os.path.exists(os.path.join(scratch, "out"))


@pytest.mark.parametrize("change", ["renamed", "missing", "retyped", "added"])
def test_a_report_over_a_mismatched_file_fails(spark, tiny, scratch, change):
    # Made-up deliveries: a good file and one whose columns differ.
    good = read_feed(spark, tiny, "shop_orders")
    bad = {
        "renamed": good.withColumnRenamed("price_usd", "price"),
        "missing": good.drop("price_usd"),
        "retyped": good.withColumn("price_usd", F.col("price_usd").cast("double")),
        "added": good.withColumn("note", F.lit("x")),
    }[change]
    for rows in (good, bad):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/shop_orders.parquet")
    with pytest.raises(SchemaMismatchError):
        jobs.order_price_discount(spark, scratch)


def test_every_pageview_lands_in_exactly_one_table(spark, odd, scratch):
    clean = loading.load_website_pageviews(spark, odd, scratch)
    quarantine = spark.read.parquet(loading.quarantine_path(scratch, "website_pageviews"))
    distinct = read_feed(spark, odd, "website_pageviews").distinct()
    assert clean.count() + quarantine.count() == distinct.count()
    assert clean.join(quarantine, "website_pageview_id").count() == 0
    assert quarantine.select("reason").distinct().collect()[0][0] == "unknown_session"


def test_merge_in_consecutive_batches_equals_one_merge(spark, small, scratch):
    parts = _split_feed(small, "shop_orders", os.path.join(scratch, "deliveries"), 4)
    target = os.path.join(scratch, "orders_table")
    for path in parts:
        merge.merge_orders(spark, target, spark.read.parquet(path))
    merge.merge_orders(spark, target, spark.read.parquet(parts[-1]))
    assert merge.latest_version(spark, target) == 5
    assert_same_rows(merge.read_orders_table(spark, target), small, merge.MERGE_ORDERS_TABLE_SQL)


def test_clustered_tables_join_without_a_shuffle(spark, tiny, scratch):
    pageviews = read_feed(spark, tiny, "website_pageviews").distinct()
    sessions = read_feed(spark, tiny, "website_sessions").distinct()
    pv = layout.write_clustered(pageviews, f"{scratch}/pv", "website_session_id", 4, "created_at")
    ss = layout.write_clustered(sessions, f"{scratch}/ss", "website_session_id", 4, "created_at")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = pv.join(ss.select("website_session_id", "utm_source"), "website_session_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, plan
        assert joined.count() == pageviews.join(sessions.select("website_session_id"), "website_session_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    month = pv.where(layout.month_filter("created_at", "2013-01-01", "2013-02-01"))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "created_at_month" in plan
    assert month.count() == pageviews.where(
        (F.col("created_at") >= "2013-01-01") & (F.col("created_at") < "2013-02-01")
    ).count()


def test_a_hot_key_is_joined_in_several_tasks_without_a_shuffle(spark, small, scratch):
    key = "website_session_id"
    pageviews, sessions = (read_feed(spark, small, name).distinct() for name in ("website_pageviews", "website_sessions"))
    hot = layout.hot_keys(pageviews, key, 64)
    ((robot, parts),) = hot.collect()
    assert parts > 3
    pv = layout.write_clustered(pageviews, f"{scratch}/pv", key, 64, "created_at", hot=hot)
    ss = layout.write_clustered(sessions, f"{scratch}/ss", key, 64, hot=hot, repeat_hot=True)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = layout.join_clustered(pv, ss.drop("created_at"), key)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where(F.col(key) == robot).select(F.spark_partition_id()).distinct().count() > 3
        expected = pageviews.join(sessions.drop("created_at"), key)
        columns = expected.columns
        assert joined.select(columns).exceptAll(expected).isEmpty() and joined.count() == expected.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _sources(folder: str) -> dict[str, str]:
    return {
        name: os.path.join(folder, name)
        for name in ("website_sessions", "website_pageviews", "shop_orders")
    }


def _deliver(spark, folder: str, name: str, index: int, rows) -> None:
    """Drop one delivery file into the feed's folder."""
    from builders import frame

    staging = os.path.join(folder, "_staging", f"{name}-{index:03d}")
    frame(spark, name, rows).coalesce(1).write.parquet(staging)
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.link(os.path.join(staging, part), os.path.join(folder, name, f"delivery-{index:03d}.parquet"))


EMPTY_FEED_JOBS = [
    "visitor_cohort_retention", "reconcile_orders", "write_enriched_pageviews", "stream_abandoned_carts",
    "session_conversion_model", "refund_risk_model", "customer_rfm_clusters", "forecast_monthly_sessions",
    "merge_orders_table", "page_conversion_probability", "session_paths", "page_transition_counts",
    "ordered_funnel_by_landing_page", "load_shop_tables", "write_clustered_pageviews",
    "stream_daily_conversion", "incremental_session_facts", "stream_pageviews_to_table",
    "lander_test_significance", "data_quality_report", "cross_sell_pair_affinity",
]


@pytest.fixture(scope="module")
def empty_feeds(spark):
    import tempfile

    from shoplens.sources.schemas import SCHEMAS

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", EMPTY_FEED_JOBS)
def test_jobs_run_on_empty_feeds(spark, empty_feeds, name):
    from shoplens.plans import jobs

    rows = getattr(jobs, name)(spark, empty_feeds).collect()
    one_row = {"lander_test_significance"}
    if name in one_row:
        assert len(rows) == 1
    elif name == "load_shop_tables":
        assert all(r["rows_read"] == 0 for r in rows) and len(rows) == 6
    elif name == "data_quality_report":
        assert all(r["value"] == 0 for r in rows)
    else:
        assert rows == []


def test_repeated_empty_merges_make_new_versions(spark, scratch):
    from shoplens.sources.schemas import SCHEMAS

    empty = spark.createDataFrame([], SCHEMAS["shop_orders"])
    target = os.path.join(scratch, "orders")
    assert merge.merge_orders(spark, target, empty) == 1
    assert merge.merge_orders(spark, target, empty) == 2
    assert merge.read_orders_table(spark, target).count() == 0


def test_refunds_and_lines_are_quarantined_with_their_reason(spark, scratch):
    from builders import d, frame, t

    # Made-up feeds: line 2 belongs to order 1; refund 8 names the wrong
    # order for it, refund 9 a line that does not exist, line 3 an unknown order.
    feeds_dir = os.path.join(scratch, "feeds")
    when = t("2013-01-01 00:00:00")
    orders = [dict(order_id=1, created_at=when, user_id=1, primary_product_id=1, items_purchased=1,
                   price_usd=d("10"), cogs_usd=d("4"))]
    items = [
        dict(order_item_id=2, created_at=when, order_id=1, product_id=1, is_primary_item=1,
             price_usd=d("10"), cogs_usd=d("4")),
        dict(order_item_id=3, created_at=when, order_id=99, product_id=1, is_primary_item=1,
             price_usd=d("10"), cogs_usd=d("4")),
    ]
    refunds = [
        dict(order_item_refund_id=7, created_at=when, order_item_id=2, order_id=1, refund_amount_usd=d("10")),
        dict(order_item_refund_id=7, created_at=when, order_item_id=2, order_id=1, refund_amount_usd=d("10")),
        dict(order_item_refund_id=8, created_at=when, order_item_id=2, order_id=5, refund_amount_usd=d("10")),
        dict(order_item_refund_id=9, created_at=when, order_item_id=42, order_id=1, refund_amount_usd=d("10")),
    ]
    for name, rows in (("shop_orders", orders), ("order_items", items), ("order_item_refunds", refunds)):
        frame(spark, name, rows).write.parquet(os.path.join(feeds_dir, f"{name}.parquet"))
    out = os.path.join(scratch, "clean")
    clean_items = loading.load_order_items(spark, feeds_dir, out)
    assert [r["order_item_id"] for r in clean_items.collect()] == [2]
    clean = loading.load_order_item_refunds(spark, feeds_dir, out)
    assert [r["order_item_refund_id"] for r in clean.collect()] == [7]
    reasons = {
        r["order_item_refund_id"]: r["reason"]
        for r in spark.read.parquet(loading.quarantine_path(out, "order_item_refunds")).collect()
    }
    assert reasons == {8: "order_mismatch", 9: "unknown_line"}
    lines = spark.read.parquet(loading.quarantine_path(out, "order_items")).collect()
    assert [(r["order_item_id"], r["reason"]) for r in lines] == [(3, "unknown_order")]


def test_each_writer_takes_an_equal_part_of_a_bucket(spark, scratch):
    moment = F.expr("timestamp_ntz'2020-01-15' + make_interval(0, cast(id % 48 as int))").alias("created_at")
    rows = spark.range(48_000).select(F.col("id").alias("website_session_id"), moment)
    table = layout.write_clustered(rows, f"{scratch}/t", "website_session_id", 1, "created_at", write_spread=16)
    writer = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    sizes = [r["count"] for r in table.groupBy(writer).count().collect()]
    assert sum(sizes) == 48_000 and len(sizes) == 16 and max(sizes) < 2 * 48_000 / 16
