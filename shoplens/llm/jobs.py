"""Each operator applied to a whole table of a folder.

A job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name, and runs with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    language,
    leaks,
    main_text,
    near_vectors,
    packing,
    phrases,
    repeats,
    shingle_join,
    token_counts,
    toxicity,
    urls,
    warc,
)
from shoplens.sources.readers import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, tables_dir, "pages"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 1,024; a row per piece."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack(docs, os.environ["TOKENIZER_DIR"]).drop("tokens")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives, as read back from them."""
    return warc.archived(spark, _table(spark, tables_dir, "pages")).drop("payload", "url")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked."""
    return urls.judge(_table(spark, tables_dir, "pages"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies."""
    return shingle_join.linked_documents(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences and lines that an earlier one has."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's group of near copies."""
    return near_vectors.linked_vectors(_table(spark, tables_dir, "embeddings"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary)


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def _fold(folds: int) -> Column:
    """The part of a split by document id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.join(labels.where(_fold(5) != 0), "doc_id"))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return toxicity.score(docs, model).select("doc_id", held_out, "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn(docs.where(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return language.identify(docs, model).select("doc_id", held_out, "lang_pred", "score", "rejected")
