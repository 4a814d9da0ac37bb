"""Small hand-built feeds for unit tests, typed with the declared schemas.

The rows are invented for the tests; missing columns are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplens.sources.schemas import SCHEMAS


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> Decimal:
    return Decimal(text)


def frame(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)
