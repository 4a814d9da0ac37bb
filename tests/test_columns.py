"""Shared column logic: channels compare text exactly and NULL matches
nothing but the NULL rules (the tag variants below are made up)."""

from __future__ import annotations

from shoplens.functions.columns import channel_predicate, first_channel, ratio, segment_predicate


def test_channels_on_hand_typed_tags(spark):
    rows = [
        ("gsearch", "nonbrand", "https://a.example", "gsearch_nonbrand"),
        (" gsearch", "nonbrand", "https://a.example", "other"),
        ("GSearch", "nonbrand", "https://a.example", "other"),
        ("gsearch", None, "https://a.example", "other"),
        ("bsearch", "brand", None, "brand_search"),
        (None, "brand", None, "brand_search"),
        (None, None, "https://b.example", "organic_search"),
        (None, None, None, "direct_type_in"),
    ]
    df = spark.createDataFrame(rows, "utm_source string, utm_campaign string, http_referer string, want string")
    got = df.select(
        "want",
        first_channel().alias("channel"),
        channel_predicate("brand_search").alias("brand"),
        channel_predicate("direct_type_in").alias("direct"),
        segment_predicate().alias("segment"),
    ).collect()
    for r in got:
        assert r["channel"] == r["want"]
        assert r["brand"] is not None and r["segment"] is not None
    # A branded visit without source matches two independent channels.
    both = [r for r in got if r["want"] == "brand_search" and r["direct"]]
    assert len(both) == 1


def test_ratio_is_null_on_zero_or_null_divisors(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 4)], "a bigint, b bigint")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, 0.75]
