"""Intermediate tables and fixed-size filters shared by the operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.readers import new_run_dir

FILTER_BITS = 1 << 23
#: Rows that a Python process gets at once.  Whole texts are long, and both Spark
#: and Python hold them.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand Python ``BATCH_ROWS`` rows at a time, or fewer if it does so already.

    Spark reads this setting when a query runs, so it must still hold when someone
    else writes the result.
    """
    now = int(spark.conf.get(_BATCH_SETTING))
    if not 0 < now <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs one task and not the steps
    before, and lets Spark plan the next joins by the table's real size.
    """
    path = new_run_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    use_small_batches(df.sparkSession)
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bit(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A bitmap of hashed ids, one megabyte for any number of them.

    It lets a scan skip most rows that no id names before an exact join; ids
    that share a bit pass too.
    """
    bits = ids.select(_bit(column).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():
        bitmap[word] = value
    return bitmap


def with_filter_bit(df: DataFrame, column: str) -> DataFrame:
    """Add ``filter_bit``, the position to look up in an ``id_filter``."""
    return df.withColumn("filter_bit", _bit(column))


def passes(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 6] >> (bits & 63)) & 1 == 1
