"""Personal data by built-in expressions against Python's own matching of the plain patterns."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from gradeledger.llm import sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made-up fragments of addresses and numbers, well formed and not.
PIECES = ["joe", "a.b", "@", "@x.org", "mail.example.com", ".", "..", "10.0.0.1", "255.255.0255.1", "300.1.1.1", "1.2.3", "4111 1111 1111 1111",
          "4111111111111112", "79927398713", "0000-0000-0000", "+1 (202) 555-0147", "+49", "+", "(", " ", " ", "-", "é", "😀", "_", "\n", "7"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                spans.append((m.start(), rank, m.end(), kind, m[0]))
    return sorted(spans)


def test_entities_equal_plain_patterns(spark):
    pick = random.Random(4)
    texts = ["", "1" * 9000, "a" * 9000 + "@b.c", "+1" + " " * 5000, "1 " * 6000, "a@b." + "c." * 4000]
    texts += ["".join(pick.choices(PIECES, k=pick.randint(1, 12))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", sanitise.entities(F.col("text")).alias("s"))
    total = 0
    for row in rows.collect():
        assert [tuple(s) for s in row.s] == expected(row.text), repr(row.text)
        total += len(row.s)
    assert total > 1000


def corpus():
    """Made-up notes in which one name stands beside one address only, and a common word beside all."""
    pick = random.Random(6)
    filler = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [f"{filler(9)} ask Zorblatt about joe@mail.example.org {filler(9)}" for _ in range(5)]
    rows += [f"{filler(9)} about {filler(30)}" for _ in range(60)]
    copied = f"{filler(9)} Quimby sue@mail.example.org {filler(3)}"
    return rows + [copied] * 6 + [None, "", "card 4111 1111 1111 1111 here"]


def test_terms_that_disclose_an_entity(spark):
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in enumerate(corpus())], "doc_id long, text string, n_chars long, spans string")
    got = {r.doc_id: r for r in sanitise.sanitised(docs).collect()}
    assert len(got) == docs.count() and set(got[0].asDict()) == set(docs.columns)
    for k in range(5):
        assert "Zorblatt" not in got[k].text and " about <EMAIL> " in got[k].text and got[k].n_chars == len(got[k].text)
    assert all("Quimby <EMAIL>" in got[k].text for k in range(65, 71))  # copies prove nothing
    assert (got[71].text, got[72].text, got[73].text) == (None, "", "card <CARD> here")
    assert all(got[k].text == corpus()[k] for k in range(5, 65))


def test_disclosing_terms_go_in_texts_without_the_entity(spark):
    """The made-up name also stands far from the address, and in a note that lacks it."""
    rows = [t and t + (" x" * 50 + " ZORBLATT" if "Zorblatt" in t else "") for t in corpus()]
    rows += ["then (zorblatt) left"] + [f"number {k}" for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in sanitise.sanitised(docs).collect()}
    assert got[74] == "then (<TERM>) left"
    assert all(got[k].endswith(" x <TERM>") and "Zorblatt " not in got[k] for k in range(5))


def test_whole_texts_count_and_near_copies_prove_nothing(spark):
    """Made-up letters: a name far from the address, in texts without it, and a letter that was copied with small changes."""
    pick = random.Random(8)
    filler = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [f"Zorblatt {filler(20)}. {filler(20)} joe@mail.example.org {filler(20)} ZORBLATT, Zorblatts" for _ in range(6)]
    rows += [f"{filler(20)} (zorblatt) {filler(5)}"] + [filler(30) for _ in range(200)]
    letter = f"{filler(30)} Quimby sue@mail.example.org {filler(30)}".split()
    rows += [" ".join([*letter[:k], filler(1), *letter[k + 1:]]) for k in (*range(20), *range(40, 60))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in sanitise.sanitised(docs).collect()}
    for k in range(7):
        assert got[k] == re.sub(r"(?i)\bzorblatt\b", "<TERM>", rows[k]).replace("joe@mail.example.org", "<EMAIL>").replace("Zorblatts", "")
    assert all(got[k] == rows[k].replace("sue@mail.example.org", "<EMAIL>") for k in range(7, len(rows)))


def test_no_python_in_the_plan_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = sanitise.with_spans(docs)
    assert found.count() == 0
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
