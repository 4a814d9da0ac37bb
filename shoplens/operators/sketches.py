"""Approximate aggregates for dashboards over very large tables.

Both use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna quantile summary of ``percentile_approx``.  Sketches
are built per map task and merged after the shuffle, so memory per group is
fixed however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import period_columns
from shoplens.operators.common import unique


def approx_distinct_users_by_month(sessions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per month of the session: exact distinct sessions and an estimate of
    distinct visitors (HyperLogLog++ with relative standard deviation
    ``relative_sd``; 5% is five standard deviations at the default)."""
    s = unique(sessions.select("website_session_id", "user_id", *period_columns("month")), "website_session_id")
    return s.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd=relative_sd).alias("approx_users"),
    )


def approx_order_value_quantiles(
    orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per primary product: exact number of distinct orders and approximate
    quantiles of the order value, each a value taken from the group whose
    rank is within 1/``accuracy`` of the requested one."""
    o = unique(orders.select("order_id", "primary_product_id", "price_usd"), "order_id")
    q = F.percentile_approx(F.col("price_usd").cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        o.groupBy("primary_product_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("primary_product_id", "orders", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )
