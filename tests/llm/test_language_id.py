"""Languages of held-out texts, made up from different syllables, and of odd ones."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from gradeledger.llm import language_id

SYLLABLES = {"aa": "ka lo mi ne tu sha".split(), "bb": "ing the er ou st wh".split(), "cc": "ñé çu жи ло ме на".split()}


def text(pick, language):
    return " ".join("".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(pick.randint(4, 60)))


def test_held_out_languages_and_odd_rows(spark):
    pick = random.Random(2)
    rows = [(k, text(pick, lang), lang, "x") for k in range(900) for lang in [pick.choice(["aa", "aa", "aa", "bb", "cc"])]]
    odd = [(900, None, "aa", None), (901, "", "bb", None), (902, "12 -- $ 4.", "cc", None), (None, "kalo", None, None), (903, rows[0][1], rows[0][2], "")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, language string")
    model = language_id.fit(docs.where("doc_id < 450 or doc_id >= 900"), rows=200)
    assert model.languages == ["aa", "bb", "cc"]
    got = docs.select("doc_id", "lang", language_id.predict(model, F.col("text")).alias("p")).collect()
    held_out = [r for r in got if r.doc_id and 450 <= r.doc_id < 900]
    assert sum(r.lang == r.p.language for r in held_out) >= .98 * len(held_out)
    assert len(got) == len(rows + odd) and all(0 <= r.p.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.p.language == "und"} == {900, 901, 902} == {r.doc_id for r in got if r.p.score == 0}


def test_rejects_below_the_precision_asked_for():
    right = np.array([[4., 0], [3, 0], [2, 0], [1, 0]])
    model = language_id.calibrate(language_id.Model(["a", "b"], np.zeros((1, 2)), np.eye(2)), right, np.array([0, 0, 0, 1]), .99)
    scores = model.chances(right).max(axis=1)
    assert scores[3] < model.least_score <= scores[2]


def test_long_text_counts_like_its_parts():
    word = "abcdefg hijk "
    assert np.allclose(language_id.shares(word * 200_000), language_id.shares(word * 20), atol=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert docs.select(language_id.predict(model, F.col("text")).alias("p")).first().p.language == "und"
