"""Boosted trees must separate held-out texts, and handle odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gradeledger.llm import quality


def text(pick, good):
    words = ["".join(pick.choices("etaoins", k=pick.randint(1, 9))) for _ in range(pick.randint(5, 80))]
    return " ".join(words) + "." if good else "!! ".join(w.upper() for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    pick = random.Random(3)
    rows = [(k, text(pick, k % 3 > 0), k % 3 > 0, "x") for k in range(900)] + [(900, None, True, None), (901, "", True, None), (None, "a", True, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean, score string")
    labels = docs.where("doc_id < 450").select("doc_id", F.col("good").cast("int").alias("quality"))
    trees = quality.fit(docs, labels.union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")))
    got = docs.select("doc_id", "good", quality.score(trees, F.col("text")).alias("chance")).collect()
    assert len(got) == len(rows) and all(0 <= r.chance <= 1 for r in got)
    held_out = [r for r in got if r.doc_id and 450 <= r.doc_id < 900]
    assert sum((r.chance >= .5) == r.good for r in held_out) >= .97 * len(held_out)


def test_no_labels_and_one_kind(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for labels, chance in [([], .5), ([(1, 1), (2, 1)], .75)]:
        trees = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {round(r[0], 9) for r in docs.select(quality.score(trees, F.col("text"))).collect()} == {chance}
    assert docs.limit(0).select(quality.score(trees, F.col("text"))).count() == 0
