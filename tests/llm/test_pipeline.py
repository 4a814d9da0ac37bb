"""The whole pipeline over the smallest and the odd tables."""

from __future__ import annotations

import os

import pytest
from rows import docs, words

import corpus_pipeline
from shoplens.llm.work import BATCH_ROWS


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(words(seed, 60)) for seed in range(3))
    rows = [(5, one), (5, one), (4, one + " more"), (None, one), (None, two), (None, two), (7, three), (7, "other"), (8, ""), (8, ""), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, table, "").collect()
    expected = [(4, one + " more"), (None, two), (7, three), (7, "other"), (8, ""), (9, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_python_gets_few_texts_at_once_whoever_runs_a_stage(spark, scratch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs(spark, [" ".join(words(1, 30))]).withColumnRenamed("doc_id", "item_id").write.parquet(f"{scratch}/benchmark.parquet")
    table = spark.range(0, 3 * BATCH_ROWS, 1, 1).selectExpr("id as doc_id", "concat('text ', id) as text")
    try:
        for stage in (corpus_pipeline.cut_repeats, corpus_pipeline.cut_leaks):
            spark.conf.set(setting, "10000")
            sizes = stage(spark, table, scratch).mapInArrow(
                lambda batches: (b.slice(0, 1).select(["doc_id"]).set_column(0, "n", [b.num_rows]) for b in batches), "n long"
            )
            assert [n for (n,) in sizes.collect()] == [BATCH_ROWS] * 3
        spark.conf.set(setting, "10")
        corpus_pipeline.use_small_batches(spark)
        assert spark.conf.get(setting) == "10"
    finally:
        spark.conf.set(setting, before)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_drop_copies(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    names, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), name.replace(" ", "-"))
        assert docs.columns == names
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > counts[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
