"""Compare a Spark result with a DuckDB check statement over the same
Parquet feeds, as multisets of rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = (
    "website_sessions",
    "website_pageviews",
    "shop_orders",
    "order_items",
    "order_item_refunds",
    "products",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in got_rows]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert_rows_close(g, e)
    else:
        assert_rows_close(normalized(got), normalized(expected))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got, expected) -> None:
    for i, (g, e) in enumerate(zip(got, expected)):
        assert _close(g, e), f"row {i}: {g} != {e}"
