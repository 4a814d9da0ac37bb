"""Table layout for joins and time filters.

``write_clustered`` writes a table bucketed (hash-clustered) on a join key
and partitioned by month of a time column.  Two tables written with the
same key and bucket count join bucket to bucket, with no shuffle; a filter
on the month column prunes whole folders, and because every file holds a
single month, a filter on the time column itself skips other months' files
by their Parquet min/max statistics.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import ts


#: The rows that a bucket has of one month are written by so many tasks at most.
TASKS_PER_MONTH = 4
#: The part of a hot key that a row belongs to; 0 for other keys.
KEY_PART = "key_part"


def month_column(time_col: str) -> str:
    return f"{time_col}_month"


def hot_keys(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Keys with more rows than an average bucket, and the number of ``parts``
    that brings each down to that size."""
    average = df.agg(F.count(F.lit(1)) / buckets).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > average)
    return counts.select(key, F.ceil(F.col("rows") / average).cast("int").alias("parts"))


def join_clustered(df: DataFrame, other: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a table written with ``hot`` keys to one written with ``repeat_hot``,
    bucket to bucket; a hot key's rows are read by several tasks."""
    return df.join(other, [key, KEY_PART], how).drop(KEY_PART)


def write_clustered(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int,
    time_col: str | None = None,
    sort_cols: tuple[str, ...] = (),
    table_name: str | None = None,
    write_spread: int = 4,
    hot: DataFrame | None = None,
    repeat_hot: bool = False,
) -> DataFrame:
    """Write ``df`` as an external table at ``path``, bucketed by ``key``
    into ``buckets`` buckets (sorted within each bucket by ``key`` and
    ``sort_cols``), and partitioned by month of ``time_col`` when given.
    Returns the table as read back.

    Each bucket (by the same hash Spark uses) is written by ``write_spread``
    tasks, which sort their rows, so their memory follows the size of a bucket
    divided by that number.  A task takes some of the months of one bucket, so
    there are few files, and a bucket holding a very hot key is written by
    several tasks rather than one.  Every file still holds a single bucket,
    which is all a bucketed join needs.

    ``hot`` lists keys with very many rows, as ``hot_keys`` finds them.  Their
    rows are dealt over several buckets by a column ``key_part``; a table they
    are joined with is written with ``repeat_hot``, which repeats its rows of
    these keys in each part.  ``join_clustered`` joins the two.
    """
    name = table_name or f"clustered_{uuid.uuid4().hex[:12]}"
    data = df
    writer_parts: list[str] = []
    if time_col is not None:
        data = data.withColumn(month_column(time_col), F.date_format(time_col, "yyyy-MM"))
        writer_parts.append(month_column(time_col))
    keys = [key]
    if hot is not None:
        keys.append(KEY_PART)
        # There are fewer hot keys than buckets, so they always fit in a broadcast.
        data = data.join(F.broadcast(hot), key, "left")
        parts = F.coalesce("parts", F.lit(1))
        if repeat_hot:
            part = F.explode(F.sequence(F.lit(0), parts - 1))
        else:
            part = F.pmod(F.hash(*df.columns), parts)
        data = data.withColumn(KEY_PART, part).drop("parts")
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    tasks = max(1, write_spread)
    spread = F.hash(*[F.col(c) for c in df.columns])
    if time_col is not None:
        spread = F.pmod(F.hash(month_column(time_col)), F.lit(tasks)) + F.pmod(spread, F.lit(TASKS_PER_MONTH))
    data = data.repartitionById(buckets * tasks, (bucket * tasks + F.pmod(spread, F.lit(tasks))).cast("int"))
    writer = data.write.mode("errorifexists").format("parquet").option("path", path)
    if writer_parts:
        writer = writer.partitionBy(*writer_parts)
    writer.bucketBy(buckets, *keys).sortBy(*keys, *sort_cols).saveAsTable(name)
    return df.sparkSession.table(name)


def month_filter(time_col: str, first: str, before: str) -> Column:
    """Rows with ``first <= time_col < before``, stated on both the time
    column and its month partition so that whole months are pruned."""
    month = F.col(month_column(time_col))
    return (
        (F.col(time_col) >= ts(first))
        & (F.col(time_col) < ts(before))
        & (month >= F.lit(first[:7]))
        & (month <= F.lit(before[:7]))
    )


# Check SQL (DuckDB): the clustered pageviews table holds exactly the
# distinct pageviews; the layout never changes row content.
WRITE_CLUSTERED_PAGEVIEWS_SQL = """
SELECT DISTINCT * FROM website_pageviews
"""
