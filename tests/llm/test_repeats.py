"""Removal of repeated passages against a look at every 50-byte string, and suffix order against plain sorting."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from gradeledger.llm import repeats, suffixes


def brute(rows):
    first, out = {}, {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    for i, b in data:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out[i] = len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g)
    return out


def documents():
    """Made-up texts with copies, shared passages of around 50 bytes, and long runs of one character."""
    pick = random.Random(12)
    make = lambda n: "".join(pick.choices("abc é", k=n))
    passages = [make(n) for n in (30, 44, 48, 49, 50, 51, 70, 200)] + ["a" * 120, "ab" * 70]
    texts = ["".join(pick.choice([make(pick.randint(0, 40)), pick.choice(passages)]) for _ in range(pick.randint(0, 8))) for _ in range(250)]
    rows = [*enumerate(texts + pick.choices(texts, k=30) + ["", None, "a" * 5000, "a" * 49])]
    pick.shuffle(rows)
    return rows


def removed(spark, rows):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, kept string").repartition(3)
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}


def test_equals_every_string(spark, monkeypatch):
    rows = documents()
    assert removed(spark, rows) == brute(rows)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(repeats, "PART_BYTES", 9_000)
    assert removed(spark, rows) == brute(rows)


def test_pieces_of_a_block_miss_no_string(monkeypatch):
    rows = [(i, t or "") for i, t in documents()]
    docs = pa.table({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows]})
    wanted = sum(max(0, len(t.encode()) - 49) for _, t in rows)
    for size in (300, 10_000, 10_000_000):
        monkeypatch.setattr(repeats, "PIECE_BYTES", size)
        block = repeats._block(docs, 3)
        places = np.concatenate([np.arange(b, e + 1) for b, e in zip(block.first, block.last)])
        assert len(places) == len(np.unique(places)) == wanted
        assert (block.last + 50 <= block.edges[block.row + 1]).all()


def test_crowded_anchors_equal_every_string(spark, monkeypatch):
    """A made-up phrase with different text around it in most documents."""
    pick = random.Random(3)
    make = lambda n: "".join(pick.choices("abcdé", k=n))
    phrase, ends = make(40), [make(8) for _ in range(12)]
    rows = documents() + [(1000 + k, make(30) + pick.choice(ends) + phrase + pick.choice(ends) + make(30)) for k in range(200)]
    for most in (0, 20):
        monkeypatch.setattr(repeats, "CROWDED", most)
        assert removed(spark, rows) == brute(rows)


def test_small_shards(monkeypatch):
    pick = random.Random(1)
    text = "".join(pick.choices("ab", k=700)).encode()
    rows = sorted((k // 3, text[(b := pick.randrange(600)):b + pick.randint(50, 76)], pick.randrange(99)) for k in range(300))
    batches = pa.table([*map(list, zip(*rows)), [b"%d" % k for k in range(300)]], ["anchor", "bytes", "owner", "digest"]).to_batches(7)
    whole = pa.Table.from_batches(repeats._sorted(iter(batches))).to_pylist()
    assert len(whole) == len(rows) and all(len(r["owners"]) == len(rows[int(r["digest"])][1]) - 49 for r in whole)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 500)
    small = pa.Table.from_batches(repeats._sorted(iter(batches))).to_pylist()
    assert len(small) == len(rows)
    # Within one anchor nothing may be missed, whatever the size of a shard.
    for r in small:
        anchor, stretch, _ = rows[int(r["digest"])]
        for k, owner in enumerate(r["owners"]):
            assert owner <= min(o for a, b, o in rows if a == anchor and stretch[k:k + 50] in b)


def test_empty_and_odd_rows(spark):
    assert removed(spark, []) == {}
    assert removed(spark, [(None, "x" * 60), (4, None), (5, "x" * 60)]) == {4: (0, 0, 0, b""), 5: (60, 0, 0, b"x" * 60)}


def test_texts_with_the_same_id_are_judged_apart(spark):
    first, second = "".join(map(str, range(60))), "".join(map(str, range(900, 930)))
    docs = spark.createDataFrame([(1, first), (2, second), (2, "ab" + first), (2, second), (3, second)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert found == [(1, 110, 0), (2, 90, 0), (2, 90, 0), (2, 112, 110), (3, 90, 90)]


def test_suffix_order_equals_plain_sorting():
    pick = random.Random(2)
    for letters, n in [("ab", 900), ("a", 200), ("abcdefgh", 3000), ("a", 1), ("\x00a\xff", 700)]:
        text = np.array([ord(c) for c in pick.choices(letters, k=n)], np.uint8)
        raw, order = text.tobytes(), suffixes.suffix_order(text, suffixes.words_at(text))
        assert sorted(order.tolist()) == list(range(n))
        starts = [raw[k:k + 50].ljust(50, b"\0") for k in order]
        assert starts == sorted(starts)
