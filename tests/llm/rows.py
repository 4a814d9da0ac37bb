"""Small invented tables for the tests of the text operators."""

from __future__ import annotations

import random


def docs(spark, texts, first=1, **more):
    """Documents numbered from ``first``, with more columns of one value."""
    schema = "doc_id long, text string" + "".join(f", {name} string" for name in more)
    return spark.createDataFrame([(k, text, *more.values()) for k, text in enumerate(texts, first)], schema)


def words(seed: int, count: int, size: int = 400) -> list[str]:
    """Random words of an invented vocabulary."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(count)]
