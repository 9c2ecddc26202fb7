"""Phrase counts and scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from gradeledger.llm import collocations


def plain(rows, least, most):
    counts = {}
    for text, lang in rows:
        words = counts.setdefault(lang or "und", Counter()) if text is not None else Counter()
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words.update(tuple(found[i:j]) for i in range(len(found)) for j in range(i + 1, min(i + 4, len(found)) + 1))
    out = set()
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        best = []
        for p, a in known.items():
            if not any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in known.items()):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out |= {(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(best)[:most], 1)}
    return out


def rows_of(pick, n):
    words = ["the", "of", "New", "york", "é", "#1", "a b", "über", "x" * 300, *"abcdefgh"]
    texts = [("".join(w + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in pick.choices(words, range(len(words), 0, -1), k=pick.randint(0, 60))),
              pick.choice(["en", "de", None])) for _ in range(n)]
    return texts + [(None, "en"), ("", "fr"), ("the of " * 400, "en"), ("one two three four five", "und")] + [("once upon a time there was", "en")] * 40


def test_equals_plain_count(spark):
    rows = rows_of(random.Random(5), 400)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, language string").repartition(3)
    for most in (2000, 7):
        got = collocations.collocations(docs, least=12, most=most).collect()
        assert {tuple(r) for r in got} == plain(rows, 12, most) and len(got) == len(set(got)) > 10


def test_crowded_words_are_spread_over_parts(spark):
    rows = rows_of(random.Random(6), 300)
    docs = spark.createDataFrame(rows, "text string, language string").na.fill("und", ["language"]).where("text is not null")
    counts = docs.mapInArrow(collocations._word_counts, "language string, word string, code bigint, n bigint").groupBy("code").sum("n").collect()
    want = None
    for parts, crowded in [(1, 0), (9, 0), (9, 4), (5, 99)]:
        crowding = np.array([r[0] for r in sorted(counts, key=lambda r: -r[1])[:crowded]], np.int64)
        dealt = docs.mapInArrow(lambda batches: collocations._dealt(batches, parts, crowding), "part int, codes array<bigint>, cells array<int>")
        found = dealt.groupBy("part").applyInArrow(lambda part: collocations._sorted(part, 12, crowding), "phrase array<bigint>, n bigint")
        got = {tuple(r[0]): r[1] for r in found.groupBy("phrase").sum("n").where("sum(n) >= 12").collect()}
        want = want or got
        assert got == want and len(got) > 20


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
