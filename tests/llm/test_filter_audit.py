"""Filter interactions against filters that really run one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from gradeledger.llm import filter_audit


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}


def test_equals_filters_in_turn(spark):
    pick = random.Random(4)
    words = [*"abcdefghijklmnopqrstuvwxyz", "É", "UP", "$5", " ", "x\x1cy"]
    texts = [" \t".join(pick.choices(words[:pick.randint(3, 31)], k=pick.choice([0, 3, 49, 50, 90]))) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(60)), None, ""]
    rows = [(k, pick.choice(texts), pick.choice(["a", "b", "", None]), "x") for k in range(300)] + [(7, "repeated", "a", "x")] * 2
    marks = [(k, pick.choice([0, 1, None]), pick.choice([0, 1])) for k in range(0, 300, 2)] + [(2, 1, 1), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(4)
    got = filter_audit.audit(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()

    good, toxic = ({m[0] for m in marks if m[k] == 1} for k in (1, 2))
    want = {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], failed(r[1] or "", {o[1] or "" for o in rows if o[0] < r[0]})) for r in rows if (r[2] or "") == part]
        sums = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                sums[f] += len(gone)
                want[part, order, step] = [len(left), len(gone), sum(d[1][f] for d in docs) - len(gone), sum(d[1][f] and sum(d[1].values()) == 1 for d in docs),
                                           sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (of, order, step), row in want.items():
            if of == part:
                row.append(sums[order[step - 1]])
    assert len(got) == len(want) == 3 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in got} == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
