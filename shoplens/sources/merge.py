"""Upserts of order deliveries into an orders table keyed by order id.

Without a transactional table format, the table is a series of complete
snapshots, ``version=<n>`` folders under the target; a merge reads the
newest committed snapshot, replaces the rows whose key arrives again, adds
the new keys and writes the result as the next version.  Readers take the
newest version whose ``_SUCCESS`` marker exists, so a merge that fails
half-way leaves the previous one in place.
Where a table format with a native MERGE is available, use that instead:
it rewrites only the files holding the merged keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import SHOP_ORDERS

KEY = "order_id"


def committed_versions(spark: SparkSession, target_dir: str) -> list[int]:
    """Version numbers whose snapshot was committed (its ``_SUCCESS``
    marker exists), from a listing of the target folder; works on any
    Hadoop-compatible file system and reads no data."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(target_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(hadoop_path(status.getPath(), "_SUCCESS")):
                versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def latest_version(spark: SparkSession, target_dir: str) -> int:
    """Newest committed version number, 0 for an empty target."""
    versions = committed_versions(spark, target_dir)
    return versions[-1] if versions else 0


def read_orders_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The newest snapshot of the orders table."""
    columns = [f.name for f in SHOP_ORDERS.fields]
    version = latest_version(spark, target_dir)
    if version == 0:
        return spark.createDataFrame([], SHOP_ORDERS)
    return spark.read.schema(SHOP_ORDERS).parquet(f"{target_dir.rstrip('/')}/version={version}").select(*columns)


def _newest_folder(spark: SparkSession, target_dir: str) -> int:
    """Highest version folder, committed or not, so a new snapshot never
    reuses the folder of a failed one."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return 0
    numbers = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("version=")
    ]
    return max(numbers, default=0)


def merge_orders(spark: SparkSession, target_dir: str, delivery: DataFrame) -> int:
    """Merge one delivery into the table: unknown keys are inserted, known
    keys replaced by the delivered row.  Repeated rows in the delivery are
    exact copies.  Merging the same delivery twice changes nothing.
    Returns the new version number."""
    columns = [f.name for f in SHOP_ORDERS.fields]
    batch = delivery.select(*columns).distinct()
    current = read_orders_table(spark, target_dir)
    merged = current.join(batch.select(KEY), KEY, "left_anti").unionByName(batch)
    version = max(latest_version(spark, target_dir), _newest_folder(spark, target_dir)) + 1
    merged.write.mode("errorifexists").parquet(f"{target_dir.rstrip('/')}/version={version}")
    return version


# Check SQL (DuckDB): after merging the whole feed the table holds one
# row per distinct order.
MERGE_ORDERS_TABLE_SQL = """
SELECT DISTINCT * FROM shop_orders
"""
