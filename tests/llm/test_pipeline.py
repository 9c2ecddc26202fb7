"""The stages one after the other over the small tables and over an empty one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "token_ids"]
    rows = result.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert not any("@mail" in (r.text or "") for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows if r.text and r.n_chars is not None)
    ids = [r.doc_id for r in rows]
    assert set(ids) <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_rows_are_dropped_whatever_their_ids(spark):
    """Made-up texts under repeated and missing ids, and an item of the benchmark without an id."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first, second, third = (" ".join(f"{letter}{k}" for k in range(60)) for letter in "abc")
    rows = [(1, first), (1, first), (2, second), (2, first + " end"), (None, first), (None, third), (None, third), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, first), (2, second), (None, third), (3, None)} and kept.count() == 4
    item = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).orderBy(F.length("text").desc()).first().text
    docs = spark.createDataFrame([(None, item), (None, first), (5, second), (5, item)], "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()} == {(None, first), (5, second)}


def test_stages_on_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
