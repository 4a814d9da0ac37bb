"""Column expressions shared by the reports.

Everything here returns a ``Column`` made of built-in Spark expressions, so
it stays inside whole-stage code generation and never calls back into
Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marketing channels, in the order used when a session must get exactly one
# of them.  Each entry is (name, utm_source, utm_campaign, referer rule);
# ``None`` for a tag means "is NULL", ``"*"`` means "any value", and the
# referer rule is "set", "unset" or "*".
CHANNEL_RULES: tuple[tuple[str, str | None, str | None, str], ...] = (
    ("gsearch_nonbrand", "gsearch", "nonbrand", "*"),
    ("bsearch_nonbrand", "bsearch", "nonbrand", "*"),
    ("brand_search", "*", "brand", "*"),
    ("organic_search", None, "*", "set"),
    ("direct_type_in", None, "*", "unset"),
)
OTHER_CHANNEL = "other"
CHANNEL_NAMES: tuple[str, ...] = tuple(rule[0] for rule in CHANNEL_RULES)


def ts(value: str) -> Column:
    """A zone-less timestamp literal; a bare date means midnight."""
    return F.lit(value).cast("timestamp_ntz")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as an unrounded double, NULL when the
    divisor is 0 or NULL (ANSI-safe)."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def _tag_matches(column: Column, wanted: str | None) -> Column:
    if wanted == "*":
        return F.lit(True)
    if wanted is None:
        return column.isNull()
    return column == F.lit(wanted)


def channel_predicate(
    name: str,
    source: str = "utm_source",
    campaign: str = "utm_campaign",
    referer: str = "http_referer",
) -> Column:
    """Whether a session belongs to one channel.  Channels are independent
    tests: a session may match none or two of them.  Text compares exactly
    (case and spaces matter)."""
    for rule_name, want_source, want_campaign, want_referer in CHANNEL_RULES:
        if rule_name == name:
            cond = _tag_matches(F.col(source), want_source) & _tag_matches(
                F.col(campaign), want_campaign
            )
            if want_referer == "set":
                cond = cond & F.col(referer).isNotNull()
            elif want_referer == "unset":
                cond = cond & F.col(referer).isNull()
            # NULL comparisons count as "no match".
            return F.coalesce(cond, F.lit(False))
    raise ValueError(f"unknown channel {name!r}")


def first_channel(
    source: str = "utm_source",
    campaign: str = "utm_campaign",
    referer: str = "http_referer",
) -> Column:
    """The first matching channel of ``CHANNEL_RULES``, else ``'other'``."""
    expr = None
    for name in CHANNEL_NAMES:
        cond = channel_predicate(name, source, campaign, referer)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_CHANNEL))


def segment_predicate(
    utm_source: str = "gsearch", utm_campaign: str = "nonbrand"
) -> Column:
    """A paid-traffic segment: exact source and campaign, NULL matches nothing."""
    return F.coalesce(
        (F.col("utm_source") == F.lit(utm_source))
        & (F.col("utm_campaign") == F.lit(utm_campaign)),
        F.lit(False),
    )


def year_col(column: str = "created_at") -> Column:
    return F.year(column).cast("int")


def month_col(column: str = "created_at") -> Column:
    return F.month(column).cast("int")


def quarter_col(column: str = "created_at") -> Column:
    return F.quarter(column).cast("int")


def period_columns(grain: str, column: str = "created_at") -> list[Column]:
    """``year`` plus ``month`` or ``quarter`` of a timestamp column."""
    if grain == "month":
        return [year_col(column).alias("year"), month_col(column).alias("month")]
    if grain == "quarter":
        return [year_col(column).alias("year"), quarter_col(column).alias("quarter")]
    raise ValueError(f"grain must be 'month' or 'quarter', not {grain!r}")


def period_names(grain: str) -> list[str]:
    """Output names of ``period_columns(grain)``."""
    return ["year", grain]


def in_closed_ranges(column: str, periods: Sequence[tuple[str, str]]) -> Column:
    """OR of closed ``between`` ranges: one scan instead of a union of scans."""
    cond = F.lit(False)
    for first, last in periods:
        cond = cond | F.col(column).between(ts(first), ts(last))
    return cond


def zero_if_null_money(column: Column) -> Column:
    """A money sum as ``DECIMAL(22,2)``, 0.00 rather than NULL over no rows.

    A sum of sums would otherwise widen by ten digits at every level."""
    return F.coalesce(column, F.lit(0)).cast("decimal(22,2)")


def erfc(x: Column, terms: int = 120) -> Column:
    """Complementary error function of a non-negative double, to about
    double precision, built from Spark expressions only.

    Below 1.5 it is 1 - erf(x), with erf(x) = 2/sqrt(pi) * exp(-x^2) *
    sum_n x * (2x^2)^n / (1*3*...*(2n+1)), a series of positive terms;
    from 1.5 on it is the continued fraction exp(-x^2) / sqrt(pi) /
    (x + (1/2)/(x + 1/(x + (3/2)/(x + ...)))), evaluated from its tail.
    """
    two_x2 = F.lit(2.0) * x * x
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda acc, n: F.struct(
            (acc["term"] * two_x2 / (F.lit(2.0) * n + F.lit(1.0))).alias("term"),
            (acc["total"] + acc["term"] * two_x2 / (F.lit(2.0) * n + F.lit(1.0))).alias("total"),
        ),
    )["total"]
    root_pi = F.lit(math.sqrt(math.pi))
    small = F.lit(1.0) - F.lit(2.0) / root_pi * F.exp(-x * x) * series
    fraction = F.aggregate(
        F.sequence(F.lit(terms), F.lit(1), F.lit(-1)),
        x,
        lambda k, n: x + (n.cast("double") / F.lit(2.0)) / k,
    )
    large = F.exp(-x * x) / (root_pi * fraction)
    return F.when(x < F.lit(1.5), small).otherwise(large)
