"""Reading the feeds with their declared schemas, and the shared folder
that jobs write to.

Feeds arrive as Parquet, one table per name under a folder.  Every file's
own schema is compared with the declared one first, so a delivery with other
columns is rejected rather than read as NULLs.  Repeated deliveries of a row are left in place here: each report
collapses them after its own filters and projection.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplens.sources.schemas import SCHEMAS

#: For each type, a value that no feed holds.
ABSENT = {
    "bigint": "cast(-9223372036854775807 as bigint)",
    "int": "cast(-2147483648 as int)",
    "decimal(12,2)": "cast(-9999999999.99 as decimal(12,2))",
    "timestamp_ntz": "timestamp_ntz'0001-01-01'",
    "string": "'\\u0000'",
}


class SchemaMismatchError(ValueError):
    """A feed's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _field_signature(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise ``SchemaMismatchError`` unless names and types match exactly
    (order included)."""
    if _field_signature(found) != _field_signature(declared):
        raise SchemaMismatchError(
            f"{name}: columns {_field_signature(found)} do not match the declared "
            f"schema {_field_signature(declared)}"
        )


def _merged_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """All columns that any file of a table has, from footers read by Spark's tasks."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatchError(f"{name}: the files' column types differ") from error
        raise


def _files_without_a_column(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Files that may lack a declared column.

    Spark fills a column that a file lacks with its ``EXISTS_DEFAULT``.  Here that
    is a value no feed holds, so every other file is skipped by its statistics.
    """
    defaults = {field.name: ABSENT[field.dataType.simpleString()] for field in declared}
    fields = [StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": defaults[f.name]}) for f in declared]
    absent = (F.col(name) == F.expr(default) for name, default in defaults.items())
    rows = spark.read.schema(StructType(fields)).parquet(path).where(reduce(or_, absent))
    return rows.select("_metadata.file_path").distinct()


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema.

    The footers of all files are compared first, in Spark's tasks.  A file whose
    columns do not match raises ``SchemaMismatchError``; it is never read as NULLs.
    """
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    found = _merged_schema(spark, path, name)
    check_schema(found, declared, name)
    feed = spark.read.schema(found).parquet(path)
    if len(feed.inputFiles()) > 1:
        for (file,) in _files_without_a_column(spark, path, declared).toLocalIterator():
            check_schema(spark.read.parquet(unquote(file)).schema, declared, name)
    return feed


def read_documents(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a collection exported as JSON documents (one per line) with the
    entity's declared schema.  Fields missing from a document read as NULL,
    and time fields held as text are parsed as zone-less timestamps."""
    declared = SCHEMAS[name]
    return spark.read.schema(declared).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store its path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one (tests, a laptop) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under ``work_root``."""
    return f"{work_root(spark).rstrip('/')}/shoplens/{job}/{uuid.uuid4().hex}"
