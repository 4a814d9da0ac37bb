"""Edge rules of the reports on small hand-built feeds (invented rows)."""

from __future__ import annotations

import math

import pytest
from builders import d, frame, t
from pyspark.sql import functions as F

from shoplens.operators import documents, experiments, traffic


def test_channel_without_orders_is_zero_and_without_sessions_null(spark):
    sessions = frame(spark, "website_sessions", [
        dict(website_session_id=1, created_at=t("2012-04-01 08:00:00"), user_id=1, is_repeat_session=0,
             utm_source="gsearch", utm_campaign="nonbrand", http_referer="https://a.example"),
        dict(website_session_id=1, created_at=t("2012-04-01 08:00:00"), user_id=1, is_repeat_session=0,
             utm_source="gsearch", utm_campaign="nonbrand", http_referer="https://a.example"),
    ])
    orders = frame(spark, "shop_orders", [])
    row = traffic.channel_conversion(sessions, orders).collect()[0]
    assert row["gsearch_nonbrand_conv_rate"] == 0.0
    assert row["bsearch_nonbrand_conv_rate"] is None


def test_orders_between_is_half_open(spark):
    orders = frame(spark, "shop_orders", [
        dict(order_id=1, created_at=t("2012-03-19 00:00:00"), user_id=1, primary_product_id=1,
             items_purchased=1, price_usd=d("1"), cogs_usd=d("1")),
        dict(order_id=2, created_at=t("2012-03-25 00:00:00"), user_id=1, primary_product_id=1,
             items_purchased=1, price_usd=d("1"), cogs_usd=d("1")),
    ])
    assert [r["order_id"] for r in documents.orders_between(orders).collect()] == [1]


def _order(order_id, user_id, price, session=None, product=1, items=1, when="2013-01-01 00:00:00"):
    return dict(order_id=order_id, created_at=t(when), website_session_id=session, user_id=user_id,
                primary_product_id=product, items_purchased=items, price_usd=d(price), cogs_usd=d("1"))


def _item(item_id, order_id, product, primary, when="2014-12-10 00:00:00", price="10.00"):
    return dict(order_item_id=item_id, created_at=t(when), order_id=order_id, product_id=product,
                is_primary_item=primary, price_usd=d(price), cogs_usd=d("4.00"))


def _pv(pv_id, session, url, when="2012-06-20 10:00:00"):
    return dict(website_pageview_id=pv_id, created_at=t(when), website_session_id=session, pageview_url=url)


def test_clickthrough_needs_a_later_pageview(spark):
    pageviews = frame(spark, "website_pageviews", [
        _pv(1, 1, "/home"), _pv(2, 1, "/products"),
        _pv(3, 2, "/products"), _pv(4, 2, "/products"),
    ])
    row = traffic.page_clickthrough(pageviews, frame(spark, "shop_orders", [])).collect()[0]
    assert row["sessions_to_product_page"] == 2 and row["clicked_to_next_page"] == 1


def test_billing_revenue_counts_each_view(spark):
    pageviews = frame(spark, "website_pageviews", [
        _pv(1, 5, "/billing", "2012-10-01 10:00:00"), _pv(2, 5, "/billing", "2012-10-01 10:01:00"),
    ])
    orders = frame(spark, "shop_orders", [_order(1, 1, "50.00", session=5)])
    row = experiments.variant_revenue(pageviews, orders).collect()[0]
    assert (row["billing_version_seen"], row["sessions"], row["revenue_per_billing_page_seen"]) == (
        "/billing", 1, 100.0)


def _session(sid, when="2012-07-01 10:00:00", source="gsearch", campaign="nonbrand"):
    return dict(website_session_id=sid, created_at=t(when), user_id=sid, is_repeat_session=0,
                utm_source=source, utm_campaign=campaign, http_referer="https://a.example")


def test_landing_page_is_chosen_before_the_variant_filter(spark):
    sessions = frame(spark, "website_sessions", [_session(1), _session(2)])
    pageviews = frame(spark, "website_pageviews", [
        _pv(10, 1, "/lander-1"), _pv(11, 2, "/products"), _pv(12, 2, "/home"),
    ])
    start = experiments.first_variant_pageview(pageviews)
    rows = experiments.session_landing_pages(sessions, pageviews, start).collect()
    assert [(r["website_session_id"], r["landing_page"]) for r in rows] == [(1, "/lander-1")]


def test_no_test_page_gives_null_start_and_no_landings(spark):
    sessions = frame(spark, "website_sessions", [_session(1)])
    pageviews = frame(spark, "website_pageviews", [_pv(1, 1, "/home")])
    start = experiments.first_variant_pageview(pageviews)
    assert start.collect()[0]["first_test_pv"] is None
    assert experiments.session_landing_pages(sessions, pageviews, start).count() == 0
    last = experiments.last_control_session(sessions, pageviews)
    assert last.collect()[0][0] == 1
    none = experiments.last_control_session(sessions, frame(spark, "website_pageviews", []))
    assert experiments.sessions_since_test(sessions, none).collect()[0][0] == 0


def test_significance_matches_the_normal_distribution(spark):
    landings = spark.createDataFrame(
        [(i, "/home") for i in range(1, 201)] + [(i, "/lander-1") for i in range(201, 401)],
        "website_session_id bigint, landing_page string",
    )
    orders = frame(spark, "shop_orders", [_order(i, 1, "1", session=i) for i in list(range(1, 11)) + list(range(201, 226))])
    row = experiments.two_proportion_test(landings, orders).collect()[0]
    n0, x0, n1, x1 = 200, 10, 200, 25
    p = (x0 + x1) / (n0 + n1)
    z = (x1 / n1 - x0 / n0) / math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
    assert (row["control_sessions"], row["control_converted"]) == (n0, x0)
    assert math.isclose(row["z_score"], z, rel_tol=1e-12)
    assert math.isclose(row["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-6)


def test_nested_views_give_empty_arrays(spark):
    products = frame(spark, "products", [
        dict(product_id=1, created_at=t("2012-03-19 09:00:00"), product_name="A"),
        dict(product_id=5, created_at=t("2015-03-01 08:00:00"), product_name="Gift · ギフト"),
    ])
    orders = frame(spark, "shop_orders", [_order(2, 1, "10"), _order(1, 1, "10"), _order(1, 1, "10")])
    nested = {r["product_id"]: r for r in documents.products_with_orders(products, orders).collect()}
    assert [o["order_id"] for o in nested[1]["related_orders"]] == [1, 2]
    assert nested[5]["related_orders"] == []
    flags = {r["_id"]: r for r in documents.order_item_flags(
        orders, frame(spark, "order_items", [_item(9, 2, 1, 1), _item(8, 2, 2, 0)])).collect()}
    assert flags[1]["primary_product"] == []
    assert [x["is_primary_item"] for x in flags[2]["primary_product"]] == [0, 1]


def test_basket_revenue_of_null_prices_is_zero_and_discount_is_exact(spark):
    orders = frame(spark, "shop_orders", [
        dict(order_id=1, created_at=t("2013-01-01 00:00:00"), user_id=1, primary_product_id=1,
             items_purchased=3, price_usd=None, cogs_usd=d("1")),
        _order(2, 1, "48.00"), _order(3, 1, "49.99"),
    ])
    totals = {r["_id"]: r["total"] for r in documents.revenue_by_basket_size(orders).collect()}
    assert totals[3] == d("0.00")
    final = sorted(
        (r["originalPrice"], r["finalprice"]) for r in documents.conditional_discount(orders).collect()
        if r["originalPrice"] is not None
    )
    assert final == [(d("48.00"), d("48.000")), (d("49.99"), d("44.991"))]
    assert documents.conditional_discount(orders).schema["finalprice"].dataType.simpleString() == "decimal(15,3)"


def test_null_source_is_a_group_of_its_own(spark):
    sessions = frame(spark, "website_sessions", [
        _session(1, source=None, campaign=None), _session(2, source=" gsearch"), _session(3),
        _session(3),
    ])
    counts = {r["_id"]: r["count"] for r in documents.sessions_by_source(sessions).collect()}
    assert counts == {None: 1, " gsearch": 1, "gsearch": 1}
    assert documents.distinct_values(sessions).count() == 3


@pytest.mark.parametrize("grain,key", [("month", "month"), ("quarter", "quarter")])
def test_growth_trend_counts_a_session_once(spark, grain, key):
    sessions = frame(spark, "website_sessions", [_session(1), _session(1)])
    orders = frame(spark, "shop_orders", [_order(1, 1, "10.00", session=1), _order(2, 1, "20.00", session=1)])
    row = traffic.growth_trend(sessions, orders, grain).collect()[0]
    assert (row["sessions"], row["orders"], row["revenue_per_order"]) == (1, 2, 15.0)
    assert key in row.asDict()


def test_growth_trend_forms_differ_only_with_double_orders(spark):
    sessions = frame(spark, "website_sessions", [_session(1), _session(2)])
    single = frame(spark, "shop_orders", [_order(1, 1, "10.00", session=1)])
    double = frame(spark, "shop_orders", [_order(1, 1, "10.00", session=1), _order(2, 1, "10.00", session=1)])
    assert traffic.growth_trend(sessions, single).collect() == traffic.growth_trend(
        sessions, single, distinct=False).collect()
    assert traffic.growth_trend(sessions, double).collect()[0]["sessions"] == 2
    assert traffic.growth_trend(sessions, double, distinct=False).collect()[0]["sessions"] == 3


def test_exported_documents_read_with_the_declared_schema(spark, scratch):
    from shoplens.sources.readers import read_documents

    # Two made-up order documents; the second lacks some fields.
    path = f"{scratch}/orders.json"
    with open(path, "w") as f:
        f.write('{"order_id": 1, "created_at": "2012-03-19 10:00:00", "user_id": 5, '
                '"primary_product_id": 1, "items_purchased": 1, "price_usd": 49.99, "cogs_usd": 19.49}\n')
        f.write('{"order_id": 2, "created_at": "2012-03-26 00:00:00", "user_id": 6}\n')
    orders = read_documents(spark, path, "shop_orders")
    assert orders.schema["created_at"].dataType.simpleString() == "timestamp_ntz"
    assert [r["order_id"] for r in documents.orders_between(orders).collect()] == [1]
    assert orders.where("order_id = 2").collect()[0]["price_usd"] is None


def test_billing_lift_value_from_published_figures(spark):
    # Per-view revenues and past-month views as reported for the billing test.
    revenue = spark.createDataFrame(
        [("/billing", 100, 22.94), ("/billing-2", 100, 31.38)],
        "billing_version_seen string, sessions bigint, revenue_per_billing_page_seen double",
    )
    traffic_df = spark.createDataFrame([(1156,)], "billing_sessions_past_month bigint")
    row = experiments.variant_lift_value(revenue, traffic_df).collect()[0]
    assert math.isclose(row["lift"], 8.44, rel_tol=1e-9)
    assert math.isclose(row["test_value"], 8.44 * 1156, rel_tol=1e-9)
    missing = experiments.variant_lift_value(revenue.where("billing_version_seen = '/billing'"), traffic_df)
    assert missing.collect()[0]["test_value"] is None


def test_incremental_orders_from_published_figures(spark):
    # Conversion rates and later sessions as reported for the landing-page test.
    conversion = spark.createDataFrame(
        [("/home", 1000, 32, 0.0319), ("/lander-1", 1000, 41, 0.0406)],
        "landing_page string, sessions bigint, orders bigint, conv_rate double",
    )
    later = spark.createDataFrame([(22972,)], "sessions_since_test bigint")
    row = experiments.incremental_orders(conversion, later).collect()[0]
    assert math.isclose(row["conv_lift"], 0.0087, rel_tol=1e-9)
    assert math.isclose(row["incremental_orders"], 0.0087 * 22972, rel_tol=1e-9)
    assert math.isclose(row["orders_per_month"], 0.0087 * 22972 / 4, rel_tol=1e-9)


def test_erfc_is_accurate_across_the_range(spark):
    from shoplens.functions.columns import erfc

    points = [0.0, 1e-6, 0.1, 0.5, 1.0, 1.499, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 5.0, 6.0, 8.0, 12.0]
    rows = spark.createDataFrame([(p,) for p in points], "x double").select("x", erfc(F.col("x")).alias("y"))
    for x, y in rows.collect():
        assert math.isclose(y, math.erfc(x), rel_tol=1e-12, abs_tol=1e-16), (x, y, math.erfc(x))


def test_nest_join_matches_null_keys_and_prunes_fields(spark):
    parents = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k bigint, name string")
    children = spark.createDataFrame([(10, 1, "x"), (11, None, "y"), (12, 1, "z")], "id bigint, k bigint, v string")
    nested = {r["name"]: r["kids"] for r in documents.nest_join(
        parents, children, "k", "k", "kids", ["id", "v"], "id").collect()}
    assert [c["id"] for c in nested["a"]] == [10, 12]
    assert [c["id"] for c in nested["b"]] == [11]
    assert nested["c"] == []
    with pytest.raises(ValueError):
        documents.nest_join(parents, children, "k", "k", "kids", ["v", "id"], "id")


def test_product_orders_can_be_pruned_to_chosen_fields(spark):
    products = frame(spark, "products", [dict(product_id=1, created_at=t("2012-03-19 09:00:00"), product_name="A")])
    orders = frame(spark, "shop_orders", [_order(2, 1, "10"), _order(1, 1, "12")])
    row = documents.products_with_orders(products, orders, fields=["price_usd"]).collect()[0]
    assert [tuple(o.asDict()) for o in row["related_orders"]] == [("order_id", "price_usd")] * 2
    assert [o["order_id"] for o in row["related_orders"]] == [1, 2]


def test_time_ranges_reach_the_scan(spark, tiny):
    from shoplens.plans import jobs

    plan = jobs.orders_between(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at," in plan and "LessThan(created_at," in plan
    plan = jobs.product_refund_rates(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_at," in plan
