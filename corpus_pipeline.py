"""Cleaning a corpus for language-model training, stage by stage.

Each stage is a function ``(spark, docs, tables_dir)`` that returns a
DataFrame.  ``run`` writes every stage's result to the cluster's shared folder
and reads it back as the next one's documents.

Stages let the session hand Python few rows at a time, and this stays so, because
their results are computed only when someone uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import leaks, packing, repeats, shingle_join, toxicity
from shoplens.llm.work import saved, use_small_batches
from shoplens.sources.readers import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model learned from the labelled ones finds toxic."""
    use_small_batches(spark)
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    judged = toxicity.score(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text"), model)
    return judged.where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id.

    Rows that repeat an id or have none are compared like any others.  Of blank
    texts, one row of each id stays, and every row without an id.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    # Saved, so that each row keeps its key.
    rows = saved(rows.withColumn("key", F.monotonically_increasing_id()), "keyed-documents")
    groups = shingle_join.linked_documents(rows.select(F.col("key").alias("doc_id"), "row.text"))
    members = groups.withColumnRenamed("doc_id", "key").join(rows.select("key", "row.doc_id"), "key")
    blank = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    group = F.struct(blank.alias("blank"), F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")).alias("id"))
    members = saved(members.select("key", "doc_id", group.alias("group")), "near-copy-groups")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = members.groupBy("group").agg(F.min(place)["key"].alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = members.join(saved(first.drop("n"), "first-copies"), "group").where("key != first").select("key")
    return rows.join(saved(copies, "near-copies"), "key", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out sentences and lines that an earlier document has.

    Every row and column stays, also where a text becomes empty.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest")
    use_small_batches(spark)
    found = repeats.remove_repeats(docs.select("doc_id", "text", rest))
    return found.select(*("text" if c == "text" else f"rest.`{c}`" for c in docs.columns))


def cut_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the passages that match benchmark items out of the documents."""
    use_small_batches(spark)
    return leaks.without_leaks(docs, _table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in training sequences."""
    use_small_batches(spark)
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", cut_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
