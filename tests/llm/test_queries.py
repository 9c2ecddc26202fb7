"""The operations as applied to the tables of a data folder: hold-out rules, digests and whole results."""

from __future__ import annotations

import hashlib
import os
import zlib

import pytest

from gradeledger.llm import queries


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


@pytest.mark.parametrize("job, parts, rest", [(queries.quality_scores, 3, 1), (queries.language_model_scores, 7, 2), (queries.document_languages, 4, 2)])
def test_learning_queries_hold_out_by_id(spark, folder, texts, job, parts, rest):
    got = {r.doc_id: r for r in job(spark, folder).collect()}
    assert set(got) == set(texts)
    assert all(r.held_out == (crc(k) % parts == rest) for k, r in got.items())


def test_languages_are_right_where_held_out(spark, folder):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    got = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in got) >= .9 * len(got)


def test_removed_passages_and_their_digests(spark, folder, texts):
    """The text of the smallest id is kept whole; lengths add up for all others."""
    got = {r.doc_id: r for r in queries.repeated_passages(spark, folder).collect()}
    first = min(texts)
    assert set(got) == set(texts) and all(r.n_bytes == len(texts[k].encode()) >= r.n_removed for k, r in got.items())
    assert got[first].n_removed == 0 and got[first].kept_sha256 == hashlib.sha256(texts[first].encode()).hexdigest()


def test_every_source_has_every_order_and_step(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = queries.filter_interactions(spark, folder)
    assert got.select("part", "filter_order", "step").distinct().count() == got.count() == 600 * docs.select("source").distinct().count()
    last = got.where("filter_order = 'ABCDE'")
    assert last.where("step = 5").agg({"kept": "sum"}).first()[0] + last.agg({"removed": "sum"}).first()[0] == docs.count()
