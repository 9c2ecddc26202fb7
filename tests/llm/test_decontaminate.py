"""Block-max WAND against scoring every entry, and items planted in documents."""

from __future__ import annotations

import random

from gradeledger.llm import decontaminate


def words(pick, n, kinds=300):
    return [f"w{int(kinds * pick.random()**2)}" for _ in range(n)]


def test_search_equals_scoring_all_entries():
    pick = random.Random(7)
    for threshold in (.1, .3, .6):
        index = decontaminate.Index([(k, " ".join(words(pick, pick.randint(3, 90)))) for k in range(400)], threshold)
        for _ in range(30):
            query, scores = set(words(pick, 60)), {}
            for w in query & index.terms.keys():
                for entry, weight in zip(*index.terms[w][:2]):
                    scores[entry] = scores.get(entry, 0) + weight
            assert {e for e, _ in index.search(query)} == {e for e, s in scores.items() if s >= threshold - 1e-9}


def test_finds_planted_items_only(spark):
    pick = random.Random(9)
    items = [(k, " ".join(words(pick, pick.choice([8, 20, 60, 150]), 5000)), 1) for k in range(40)] + [(40, None, 1), (41, "", 1), (3, "x y z q", 1), (50, "one two", 1)]
    docs, planted = [], set()
    for d in range(300):
        body = words(pick, pick.choice([0, 5, 90, 700]), 5000)
        if d % 5 == 0:
            item = items[pick.randrange(40)]
            at = pick.randint(0, len(body))
            body[at:at] = item[1].upper().replace(" ", ",\n").split(" ")
            planted.add((d, item[0]))
        docs.append((d, " ".join(body), "s"))
    docs += [(900, None, "s"), (901, "", "s"), (0, docs[0][1], "s"), (None, items[0][1], "s")]
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(3),
                                       spark.createDataFrame(items, "item_id long, text string, doc_id int"))
    got = [(r.doc_id, r.item_id) for r in found.collect()]
    assert sorted(got) == sorted(planted)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    for docs, items in [(none, one), (one, none), (none, none)]:
        assert decontaminate.contaminated(docs, items.withColumnRenamed("doc_id", "item_id")).count() == 0
