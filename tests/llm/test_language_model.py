"""Counts and base scores against plain Python, and the network against its own laws."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gradeledger.llm import language_model
from gradeledger.llm.recurrent import Network
from gradeledger.llm.shingles import words


def test_scores_equal_plain_counts_and_learn_context(spark):
    pick = random.Random(5)
    pair = lambda k: " ".join(pick.choice([f"a{k} b{k}", f"c{k} d{k}"]) for _ in range(30))  # made-up "languages"
    rows = [(i, pair(i % 4) + f" Rare{i}.", "x") for i in range(200)] + [(200, None, "x"), (201, "", "x"), (202, "new words é!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_documents(docs, docs.where("doc_id < 150"), frequent=12).collect()}
    words = {i: (t or "").encode().lower().split() + [b""] for i, t, _ in rows}
    counts = Counter(w for i in range(150) for w in words[i])
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, r in got.items():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words[i])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(counts[w] > 0 for w in words[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score) and r.score < 0
    assert sum(got[i].score > got[i].base_score for i in range(150, 200)) > 45


def test_all_training_texts_take_part(spark):
    """Made-up texts: only the last few of many, in order of their hashes, show which word follows "if"."""
    shown = "if then " * 20
    last = spark.range(3000).orderBy(F.desc(F.xxhash64("id", F.lit(shown)))).limit(30)
    few = {r.id for r in last.collect()}
    rows = [(i, shown if i in few else "so on and then " * 5) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([(1, shown)], "doc_id long, text string")
    got = language_model.score_documents(asked, docs).collect()[0]
    assert got.score > got.base_score


def test_long_texts_are_learned_whole():
    net = Network(np.ones(14), 4, 2, hidden=5)
    pick = np.random.default_rng(4)
    assert net.fit([[pick.integers(0, 14, n) for n in (1, 1024, 1025, 5000)], [], [np.array([3])]]) == 7051


def test_network_gradient_and_probabilities():
    pick = np.random.default_rng(3)
    net = Network(pick.integers(1, 50, 14).astype(float), 4, 2, hidden=5)
    net.weights = {name: pick.standard_normal(w.shape) * .3 for name, w in net.weights.items()}
    # Over all words and kinds the probabilities of a first token add up to one.
    assert math.isclose(np.exp(net.score([np.array([k]) for k in range(14)])).sum(), 1, rel_tol=1e-5)
    texts = [pick.integers(0, 14, n) for n in (3, 90, 41)]
    assert np.allclose(net.score(texts), [net.score([t])[0] for t in texts], rtol=1e-5)
    numbers, before, _ = net._laid_out([texts[0], texts[2][:9]], 2)
    real, state = numbers >= 0, np.zeros((5, 2))
    loss = lambda: -net._output(net._steps(before, state)[0].transpose(1, 0, 2)[:, real].astype(float), numbers[real], None)[0].mean()
    gradient = net._learn(before, numbers, real, state)[0]
    for name, w in net.weights.items():
        at = tuple(pick.integers(0, n) for n in w.shape) if name != "input" else (before[1, 0], 2)
        old, w[at] = w[at], w[at] + 1e-2
        up = loss()
        w[at] = old - 1e-2
        down = loss()
        w[at] = old
        assert abs((up - down) / 2e-2 - gradient[name][at]) < 2e-3, name


def test_words_of_many_texts_at_once():
    texts = [" A\x0b\x0cb\u00a0C\x1cd\x85 \u00c9\n", "", " \t ", "one", "Two  three"]  # made-up spacing
    found, edges = language_model._words(pa.array(["left out", *texts])[1:])
    got = [w.encode() for w in found.to_pylist()]
    assert [got[a:b] for a, b in zip(edges, edges[1:])] == [words(t) for t in texts]


def test_words_are_counted_by_column(monkeypatch):
    """Equal to plain counts, also when a task's counts leave it in parts; no word is looked at by itself."""
    texts = [f"The end{k}. a{k % 7}, \u00e9t\u00e9{k}! \u00e9 the x{k}\u00e9 {k}" for k in range(300)] + [None, "", "?"]  # made-up words
    counts, kind = Counter(w for t in texts for w in [*words(t or ""), b""]), language_model.kind
    monkeypatch.setattr(language_model, "kind", None)
    monkeypatch.setattr(language_model, "COUNTED_BYTES", 9000)
    batches = [pa.RecordBatch.from_arrays([pa.array(texts[k:k + 50], pa.string())], ["text"]) for k in range(0, len(texts), 50)]
    parts, got = list(language_model._counted(iter(batches))), Counter()
    for word, of_kind, count in (row.values() for part in parts for row in part.to_pylist()):
        assert of_kind == (kind(word.encode()) if word else -1)
        got[word.encode()] += count
    assert got == counts and len(parts) > 2


def test_steps_without_a_word_count_nothing():
    pick, net = np.random.default_rng(6), Network(np.ones(14), 4, 2, hidden=5)
    states, numbers = pick.standard_normal((5, 9)).astype(np.float32), np.array([3, -1, 13, 0, -2, 7, 7, 12, -1])
    net.weights = {name: pick.standard_normal(w.shape).astype(np.float32) for name, w in net.weights.items()}
    some, all_, part = numbers >= 0, *({name: np.zeros_like(w) for name, w in net.weights.items()} for _ in range(2))
    logs, back = net._output(states, numbers, all_)
    expected = net._output(states[:, some], numbers[some], part)
    assert not logs[~some].any() and not back[:, ~some].any()
    assert np.allclose(logs[some], expected[0]) and np.allclose(back[:, some], expected[1])
    assert all(np.allclose(all_[name], part[name]) for name in part)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert language_model.score_documents(one, none).collect()[0].n_known == 0


def test_each_text_is_learned_once_whatever_the_size(spark, monkeypatch):
    learned, averaged = [], language_model._averaged

    def noted(batches):
        for row in averaged(batches):
            learned.append(row["learned"][0].as_py())
            yield row

    monkeypatch.setattr(language_model, "_averaged", noted)
    docs = spark.createDataFrame([(i, "one two three") for i in range(60)], "doc_id long, text string").repartition(2)
    assert language_model.score_documents(docs, docs).first().train_tokens == sum(learned) == 240
