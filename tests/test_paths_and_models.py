"""Chunked click-path algorithms, the Markov solver, sketches and models,
checked against brute force, exact counts and held-out criteria."""

from __future__ import annotations

import math

import duckdb
import numpy as np
from compare import assert_same_rows
from pyspark.sql import functions as F

from shoplens.operators import  paths, sketches
from shoplens.plans import jobs
from shoplens.sources.readers import new_run_dir, read_feed


def _pv(spark, d):
    return read_feed(spark, d, "website_pageviews")


def test_transitions_survive_tiny_chunks(spark, odd):
    # A few rows per chunk forces long sessions to be stitched across many chunks.
    df = paths.page_transition_counts(_pv(spark, odd), rows_per_chunk=7)
    assert_same_rows(df, odd, paths.PAGE_TRANSITION_COUNTS_SQL)


def test_paths_survive_tiny_chunks(spark, odd):
    df = paths.session_paths(_pv(spark, odd), rows_per_chunk=7)
    assert_same_rows(df, odd, paths.SESSION_PATHS_SQL)


def _markov_brute_force(tables_dir: str) -> dict[str, float]:
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW pv AS SELECT DISTINCT * FROM read_parquet('{tables_dir}/website_pageviews.parquet')"
    )
    rows = con.execute(
        """WITH o AS (SELECT website_session_id s, website_pageview_id id,
                             COALESCE('u' || pageview_url, 'n') st FROM pv),
                t AS (SELECT st a, COALESCE(lead(st) OVER (PARTITION BY s ORDER BY id), 'x') b FROM o)
           SELECT a, b, COUNT(*) FROM t GROUP BY 1, 2"""
    ).fetchall()
    states = sorted({r[0] for r in rows} | {r[1] for r in rows})
    index = {s: i for i, s in enumerate(states)}
    counts = np.zeros((len(states), len(states)))
    for a, b, c in rows:
        counts[index[a], index[b]] += c
    target = "u/thank-you-for-your-order"
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    transient = [i for i, s in enumerate(states) if s not in (target, "x")]
    q = p[np.ix_(transient, transient)]
    b = p[np.ix_(transient, [index[target]])].ravel()
    h = dict(zip([states[i] for i in transient], np.linalg.solve(np.eye(len(transient)) - q, b)))
    h[target] = 1.0
    return h


def test_conversion_probability_solves_the_chain(spark, odd):
    got = paths.page_conversion_probability(_pv(spark, odd), new_run_dir(spark, "test-markov")).collect()
    expected = _markov_brute_force(odd)
    assert len(got) == len(expected)
    for url, visits, prob in got:
        key = "n" if url is None else "u" + url
        assert visits > 0
        assert abs(prob - expected[key]) < 1e-6


def test_approx_users_within_five_percent(spark, small):
    sessions = read_feed(spark, small, "website_sessions")
    exact = {
        (r[0], r[1]): r[2]
        for r in sessions.groupBy(F.year("created_at"), F.month("created_at"))
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    for r in sketches.approx_distinct_users_by_month(sessions).collect():
        assert abs(r["approx_users"] - exact[(r["year"], r["month"])]) <= 0.05 * exact[(r["year"], r["month"])]


def test_quantiles_respect_rank_bounds(spark, small):
    orders = read_feed(spark, small, "shop_orders")
    prices: dict[int, list[float]] = {}
    for pid, price in orders.select("order_id", "primary_product_id", "price_usd").distinct().select(
        "primary_product_id", "price_usd"
    ).collect():
        prices.setdefault(pid, []).append(float(price))
    for r in sketches.approx_order_value_quantiles(orders).collect():
        values = prices[r["primary_product_id"]]
        n = len(values)
        assert r["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def _check_calibration(scored, label_col, prob_col, features, min_group):
    rows = scored.cache()
    for feature in features:
        for r in (
            rows.groupBy(feature)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(prob_col).alias("p"), F.avg(label_col).alias("y"))
            .where(F.col("n") >= min_group)
            .collect()
        ):
            assert abs(r["p"] - r["y"]) <= 0.01, (feature, r)
    rate = rows.agg(F.avg(label_col)).first()[0]
    loss = F.avg(-(F.col(label_col) * F.log(prob_col) + (1 - F.col(label_col)) * F.log(1 - F.col(prob_col))))
    base = F.avg(-(F.col(label_col) * math.log(rate) + (1 - F.col(label_col)) * math.log(1 - rate)))
    model_loss, base_loss = rows.select(loss, base).first()
    assert model_loss <= base_loss
    assert rows.where((F.col(prob_col) < 0) | (F.col(prob_col) > 1)).count() == 0


def test_session_model_is_calibrated(spark, small):
    scores = jobs.session_conversion_model(spark, small)
    sessions = read_feed(spark, small, "website_sessions").distinct()
    converted = (
        read_feed(spark, small, "shop_orders").select("website_session_id").distinct().withColumn("y", F.lit(1.0))
    )
    landing = (
        _pv(spark, small).distinct().groupBy("website_session_id")
        .agg(F.min_by("pageview_url", "website_pageview_id").alias("landing_page"))
    )
    data = (
        sessions.join(scores, "website_session_id")
        .join(converted, "website_session_id", "left")
        .join(landing, "website_session_id", "left")
        .fillna({"y": 0.0})
        .withColumn("month_of_year", F.month("created_at"))
    )
    assert scores.count() == sessions.count()
    _check_calibration(
        data, "y", "conversion_probability",
        ["utm_source", "utm_campaign", "device_type", "is_repeat_session", "landing_page", "month_of_year"],
        1000,
    )


def test_refund_model_is_calibrated(spark, small):
    scores = jobs.refund_risk_model(spark, small)
    items = read_feed(spark, small, "order_items").distinct()
    refunded = read_feed(spark, small, "order_item_refunds").select("order_item_id").distinct().withColumn(
        "y", F.lit(1.0)
    )
    data = (
        items.join(scores, "order_item_id")
        .join(refunded, "order_item_id", "left")
        .fillna({"y": 0.0})
        .withColumn("sale_month", F.date_format("created_at", "yyyy-MM"))
    )
    assert scores.count() == items.count()
    _check_calibration(data, "y", "refund_probability", ["product_id", "sale_month"], 100)


def test_rfm_segments_cover_every_buyer(spark, small):
    out = jobs.customer_rfm_clusters(spark, small)
    buyers = read_feed(spark, small, "shop_orders").select("user_id").distinct().count()
    assert out.count() == buyers
    assert out.select("segment").distinct().count() <= 4
    assert out.where("recency_days < 0 OR frequency < 1").count() == 0


def test_forecast_follows_the_trend(spark, small):
    out = jobs.forecast_monthly_sessions(spark, small).collect()
    assert out
    per_channel: dict[str, int] = {}
    for r in out:
        per_channel[r["channel"]] = per_channel.get(r["channel"], 0) + 1
        assert r["forecast_sessions"] > 0 and r["forecast_orders"] >= 0
        assert (r["year"], r["month"]) > (2015, 2)
    assert set(per_channel.values()) == {3}


def test_path_parts_concatenate_to_the_path(spark, odd):
    pv = _pv(spark, odd)
    parts = paths.session_path_parts(pv, rows_per_chunk=7)
    stitched = (
        parts.groupBy("website_session_id")
        .agg(F.array_sort(F.collect_list(F.struct("part", "urls"))).alias("p"), F.sum("pageviews").alias("n"))
        .select("website_session_id", "n", F.flatten(F.transform("p", lambda x: x["urls"])).alias("path"))
    )
    whole = {r["website_session_id"]: (r["pageviews"], r["path"]) for r in paths.session_paths(pv).collect()}
    got = {r["website_session_id"]: (r["n"], r["path"]) for r in stitched.collect()}
    assert got == whole
    assert parts.groupBy("website_session_id").count().where("count > 1").count() > 0
