"""Reports over a few invented rows whose results are worked out by hand."""

from __future__ import annotations

from builders import d, frame, t

from shoplens.operators import experiments, quality, traffic, visitors


def visit(number, day, user=1, source="gsearch", campaign="nonbrand", referer="https://a.example"):
    return dict(website_session_id=number, created_at=t(day), user_id=user, is_repeat_session=0,
                utm_source=source, utm_campaign=campaign, http_referer=referer)


def order(number, day, session, price, user=1):
    return dict(order_id=number, created_at=t(day), website_session_id=session, user_id=user,
                primary_product_id=1, items_purchased=1, price_usd=d(price), cogs_usd=d("1"))


def rows(df):
    return [tuple(row) for row in df.collect()]


def test_growth_and_conversion_by_period(spark):
    sessions = frame(spark, "website_sessions", [
        visit(1, "2012-03-31"), visit(1, "2012-03-31"), visit(2, "2012-04-01"), visit(3, "2012-05-01"),
        visit(4, "2012-05-02", source=None, campaign=None), visit(5, "2012-05-02", None, None, None, None),
    ])
    orders = frame(spark, "shop_orders", [
        order(1, "2012-04-02", 1, "10"), order(1, "2012-04-02", 1, "10"), order(2, "2012-05-02", 3, "30"),
        order(3, "2012-05-03", 3, "20"), order(4, "2012-05-03", None, "9"), order(5, "2012-05-03", 77, "9"),
    ])
    assert rows(traffic.growth_trend(sessions, orders)) == [
        (2012, 3, 1, 1, 1.0, 10.0, 10.0), (2012, 4, 1, 0, 0.0, None, None), (2012, 5, 3, 2, 2 / 3, 25.0, 50 / 3)]
    assert rows(traffic.growth_trend(sessions, orders, "quarter")) == [
        (2012, 1, 1, 1, 1.0, 10.0, 10.0), (2012, 2, 4, 2, 0.5, 25.0, 12.5)]
    assert rows(traffic.channel_conversion(sessions, orders)) == [
        (2012, 1, 1.0, None, None, None, None), (2012, 2, 1.0, None, None, 0.0, 0.0)]


def test_revenue_of_an_experiment(spark):
    extra = spark.createDataFrame([(0.01, 200, 2.0, 0.5)], "conv_lift double, sessions_since_test long, incremental_orders double, orders_per_month double")
    later = spark.createDataFrame([(7,), (8,)], "website_session_id long")
    orders = frame(spark, "shop_orders", [order(1, "2012-12-01", 7, "40"), order(1, "2012-12-01", 7, "40"), order(2, "2012-12-01", 8, "60"), order(3, "2012-12-01", 9, "900")])
    assert rows(experiments.incremental_revenue(extra, later, orders)) == [(2.0, 50.0, 100.0, 25.0)]
    assert rows(experiments.incremental_revenue(extra, later.limit(0), orders)) == [(2.0, None, None, None)]


def test_revenue_credited_to_the_channels_of_visits(spark):
    sessions = frame(spark, "website_sessions", [
        visit(1, "2013-01-01"), visit(1, "2013-01-01"), visit(2, "2013-01-02", campaign="brand"), visit(3, "2013-01-02"),
        visit(4, "2013-01-09", source="social"), visit(5, "2013-01-01", user=2)])
    orders = frame(spark, "shop_orders", [order(1, "2013-01-02", 3, "30"), order(2, "2013-01-31", 3, "40"), order(3, "2013-01-31", None, "5", 3)])
    result = {r.channel: (r.first_visit_revenue, r.last_visit_revenue, round(r.shared_revenue, 9)) for r in traffic.channel_revenue_attribution(sessions, orders).collect()}
    assert result == {"gsearch_nonbrand": (70, 30, 40.0), "brand_search": (0, 0, 20.0), "other": (0, 40, 10.0), "unknown": (5, 5, 5.0)}


def test_visitors_who_come_back_and_buy(spark):
    sessions = frame(spark, "website_sessions", [
        visit(1, "2012-11-30", user=1), visit(1, "2012-11-30", user=1), visit(2, "2012-11-01", user=2),
        visit(3, "2013-01-15", user=1), visit(4, "2013-01-20", user=1), visit(5, "2013-01-01", user=3),
    ])
    orders = frame(spark, "shop_orders", [
        order(1, "2012-11-02", None, "10", user=1), order(2, "2013-01-15", 3, "5", user=1),
        order(3, "2013-01-16", 3, "7", user=1), order(3, "2013-01-16", 3, "7", user=1),
        order(4, "2013-02-01", None, "9", user=2), order(5, "2012-12-31", None, "9", user=3),
        order(6, "2013-01-01", None, "9", user=4),
    ])
    found = sorted((str(r[0]), *map(str, r[1:])) for r in rows(visitors.cohort_retention(sessions, orders)))
    assert found == [
        ("2012-11-01", "0", "2", "2", "1", "10.00", "1.0"),
        ("2012-11-01", "2", "2", "1", "1", "12.00", "0.5"),
        ("2012-11-01", "3", "2", "0", "1", "9.00", "0.0"),
        ("2013-01-01", "0", "1", "1", "0", "0.00", "1.0"),
    ]


def test_orders_that_disagree_with_their_lines(spark):
    def line(number, order_id, price, cost="1"):
        return dict(order_item_id=number, created_at=t("2013-01-01"), order_id=order_id, product_id=1,
                    is_primary_item=1, price_usd=d(price), cogs_usd=d(cost))

    def refund(number, line_id, amount):
        return dict(order_item_refund_id=number, created_at=t("2013-02-01"), order_item_id=line_id, order_id=1,
                    refund_amount_usd=d(amount))

    orders = frame(spark, "shop_orders", [order(n, "2013-01-01", n, "10") for n in (1, 1, 2, 3, 4)])
    items = frame(spark, "order_items", [
        line(1, 1, "10"), line(1, 1, "10"), line(2, 2, "4"), line(3, 2, "6"), line(4, 4, "10"), line(5, 99, "10"),
    ])
    # Line 4 is paid back one and a half times.
    refunds = frame(spark, "order_item_refunds", [refund(1, 1, "10"), refund(2, 4, "10"), refund(3, 4, "5"), refund(4, 5, "50")])
    found = sorted((r[0], r[1], float(r[2]), float(r[3])) for r in rows(quality.reconcile_orders(orders, items, refunds)))
    assert found == [
        (2, "cost", 1.0, 2.0), (2, "items", 1.0, 2.0),
        (3, "cost", 1.0, 0.0), (3, "items", 1.0, 0.0), (3, "price", 10.0, 0.0),
        (4, "refunds", 10.0, 15.0),
    ]


def test_page_addresses_have_one_spelling(spark):
    spellings = {
        "/CART/?gclid=x": "/cart", "  /Cart / /": "/cart", "/a/b//#top?x": "/a/b", "?x": "/", "": "/", " / ": "/",
        "/ÉTÉ ": "/été", "/a b": "/a b", "\t/a": "\t/a", None: None,
    }
    table = spark.createDataFrame([(url, page) for url, page in spellings.items()], "url string, page string")
    assert all(r.found == r.page for r in table.select("page", visitors.page_address("url").alias("found")).collect())
