"""MaxScore search against scores of all pairs."""

from __future__ import annotations

import random

from gradeledger.llm import exact_search


def brute(rows, k):
    """Best k of every pair, for ids divisible by 100."""
    rows = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = set()
    for q, a in rows:
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


def test_equals_all_pairs(spark):
    pick = random.Random(1)
    dense = [(i, [pick.randint(-50, 50) for _ in range(12)]) for i in range(900)]
    sparse = [(i, [pick.choice([0, 0, 0, 0, pick.randint(-3, 9)]) for _ in range(pick.randint(0, 30))]) for i in range(1000, 1700)]
    ties = [(i, [1, 1, 1]) for i in range(2000, 2101)]
    odd = [(3000, None), (None, [1, 2]), (3100, [1, None]), (3200, []), (3300, [0, 0]), (5, dense[5][1])]
    rows = dense + sparse + ties + odd
    vectors = spark.createDataFrame(rows, "id long, weights array<long>").repartition(3)
    got = exact_search.top_k(vectors, vectors.where("id % 100 = 0"), k=10, shard_rows=128, query_rows=7)
    assert {tuple(r) for r in got.collect()} == brute(rows, 10)


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(100, [2]), (1, [3]), (2, [3])], "id long, weights array<long>")
    got = exact_search.top_k(vectors, vectors.where("id = 100")).collect()
    assert [tuple(r) for r in got] == [(100, 1, 1, 6), (100, 2, 2, 6)]
    assert exact_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_quantised_drops_what_has_no_number(spark):
    rows = [(1, [0.5, -0.0001]), (2, [float("nan")]), (3, [float("inf")]), (4, [None]), (5, None), (6, [])]
    got = exact_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {(r.id, tuple(r.weights)) for r in got.collect()} == {(1, (512, -1)), (6, ())}
