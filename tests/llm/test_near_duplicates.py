"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from gradeledger.llm import near_duplicates
from gradeledger.llm.components import connected_components


def brute(rows):
    """Smallest reachable id and set size per document, from all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        n = max(len(words) - 4, min(1, len(words)))
        sets[i] = {tuple(words[k:k + 5]) for k in range(n)}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def edited(pick, words, share):
    return " ".join(pick.choice("xyz") * 3 + str(pick.random()) if pick.random() < share else w for w in words)


def documents():
    """Made-up word salad with exact, near and far copies."""
    pick = random.Random(8)
    rows, i = [], 0
    for size, copies, share in [(200, 60, .03), (80, 30, .05), (40, 12, .04), (6, 4, .05), (3, 3, 0), (3000, 4, .02)]:
        words = [f"w{pick.randrange(9999)}" for _ in range(size)]
        for _ in range(copies):
            rows.append((i := i + 1, edited(pick, words, share * pick.random() * 2)))
            if pick.random() < .3:
                rows.append((i := i + 1, rows[-1][1].upper() + "\n"))
    for _ in range(60):
        rows.append((i := i + 1, " ".join(f"w{pick.randrange(9999)}" for _ in range(pick.randrange(60)))))
    pick.shuffle(rows)
    return [*rows, (900, None), (901, ""), (902, " \n "), (903, None)]


def grouped(spark, rows):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, component_id string")
    return {r.doc_id: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs.repartition(3)).collect()}


def test_equals_all_pairs(spark):
    rows = documents()
    expected = brute(rows)
    assert 60 < sum(kept for *_, kept in expected.values()) < len(rows) - 60
    assert grouped(spark, rows) == expected


def test_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 16)
    rows = documents()
    assert grouped(spark, rows) == brute(rows)


def test_empty_and_repeated_rows(spark):
    assert grouped(spark, []) == {}
    assert grouped(spark, [(1, "a b"), (1, "a b"), (2, "A b"), (None, "a b")]) == {1: (1, 1, True), 2: (1, 1, False)}


def test_components_of_long_chains_and_stars(spark):
    pick = random.Random(2)
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)] + [(159, 99)]
    edges = chain + star + [(7, 7), (None, 3)]
    pick.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(k, 0) for k in range(1, 41)} | {(k, 99) for k in range(100, 160)}
