"""Find documents that contain items of a benchmark.

The items form a BM25 index.  Every passage of every document is a query; block-
max WAND skips items whose score can't reach the threshold.  A hit counts if both
the question and the answer of the item overlap with the passage.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.chunks import groups

#: Words of an index entry; longer items have several.  Passages are twice as long and begin at every such step.
STEP = 64
#: Bytes of item texts in one index.  More items are searched in several indexes, each of bounded size.
INDEX_BYTES = 16_000_000
BLOCK = 16
_APART = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    """Words in lower case; marks and spaces part them."""
    return text.lower().encode().translate(_APART).split()


class Index:
    """BM25 weights of item entries, as shares of each entry's score for its own text."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, k1: float = 1.2, b: float = 0.75) -> None:
        self.threshold, self.entries = threshold, []
        for item, text in items:
            found = words(text)
            n = max(1, math.ceil(len(found) / STEP))
            for k in range(n):
                part = found[len(found) * k // n:len(found) * (k + 1) // n]
                if len(part) > 2:
                    self.entries.append((item, part))
        used = Counter(w for _, part in self.entries for w in set(part))
        n, mean = len(self.entries), sum(len(p) for _, p in self.entries) / max(1, len(self.entries))
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for e, (_, part) in enumerate(self.entries):
            weight = {w: math.log(1 + (n - used[w] + 0.5) / (used[w] + 0.5)) * tf * (k1 + 1) / (
                tf + k1 * (1 - b + b * len(part) / mean)) for w, tf in Counter(part).items()}
            whole = sum(weight.values())
            for w in weight:
                postings.setdefault(w, []).append((e, weight[w] / whole))
        self.terms = {}
        for w, found in postings.items():
            entries, weights = [e for e, _ in found], [x for _, x in found]
            self.terms[w] = entries, weights, max(weights), [max(weights[k:k + BLOCK]) for k in range(0, len(weights), BLOCK)]
        # What each known pair of neighbouring words can add to the overlaps of a question, an answer, and to their sum.
        self.numbers = {w: k for k, w in enumerate(self.terms)}
        shares: dict[int, list[float]] = {}
        for e in range(n):
            question, answer = parts = self.parts(e)
            counts = [Counter(some) for some in parts]
            for a, b in {*question, *answer}:
                own = [count[a, b] / len(some) for count, some in zip(counts, parts)]
                key = self.numbers[a] * len(self.numbers) + self.numbers[b]
                shares[key] = [*map(max, shares.get(key, [0.0] * 3), [*own, sum(own)])]
        self.pairs = np.array(sorted(shares), np.int64)
        self.shares = np.array([shares[k] for k in self.pairs.tolist()]).reshape(-1, 3)

    def search(self, query: set[bytes]) -> list[tuple[int, float]]:
        """All entries whose score for the query reaches the threshold (block-max WAND)."""
        lists = [[self.terms[w][0][0], 0, *self.terms[w]] for w in query if w in self.terms]
        hits, least = [], self.threshold - 1e-9
        while lists:
            lists.sort(key=lambda x: x[0])
            reach, pivot = 0.0, None
            for k, x in enumerate(lists):
                reach += x[4]
                if reach >= least:
                    pivot = k
                    break
            if pivot is None:
                break
            entry = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == entry:
                pivot += 1
            block = 0.0
            for x in lists[:pivot + 1]:
                x[1] = bisect_left(x[2], entry, x[1])
                block += x[5][x[1] // BLOCK] if x[1] < len(x[2]) else 0.0
            if block >= least:
                score = sum(x[3][x[1]] for x in lists[:pivot + 1] if x[1] < len(x[2]) and x[2][x[1]] == entry)
                if score >= least:
                    hits.append((entry, score))
                after = entry + 1
            else:  # no entry up to the next block border or the next list can reach it
                ends = [x[2][min(len(x[2]), (x[1] // BLOCK + 1) * BLOCK) - 1] + 1 for x in lists[:pivot + 1] if x[1] < len(x[2])]
                after = max(entry + 1, min(ends + [x[0] for x in lists[pivot + 1:pivot + 2]]))
            for x in lists[:pivot + 1]:
                x[1] = bisect_left(x[2], after, x[1])
                x[0] = x[2][x[1]] if x[1] < len(x[2]) else -1
            lists = [x for x in lists if x[0] >= 0]
        return hits

    def parts(self, entry: int) -> tuple[list, list]:
        """Neighbouring word pairs of an entry's question and answer; the last third counts as the answer."""
        part = self.entries[entry][1]
        pairs = [*zip(part, part[1:])]
        cut = len(pairs) - len(pairs) // 3 - (len(pairs) < 3)
        return pairs[:cut], pairs[cut:]

    def passages(self, found: list[bytes], overlap: float) -> list[int]:
        """Begins of the passages whose word pairs could make up both overlaps; no other can hold a match."""
        if len(found) < 3 or not len(self.pairs):
            return []
        ids = np.array([self.numbers.get(w, -1) for w in found], np.int64)
        keys = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.numbers) + ids[1:], -1)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        share = np.cumsum(np.where((self.pairs[at] == keys)[:, None], self.shares[at], 0), axis=0)
        share = np.concatenate([[[0, 0, 0]], share])
        begins = np.arange(0, len(found), STEP)
        reach = share[np.minimum(begins + 2 * STEP, len(keys))] - share[np.minimum(begins, len(keys))]
        return begins[(reach >= np.array([overlap, overlap, 2 * overlap]) - 1e-9).all(axis=1)].tolist()

    def matches(self, text: str, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items in a text, each with its best score and the overlaps there."""
        found, out = words(text), {}
        for begin in self.passages(found, overlap):
            passage = found[begin:begin + 2 * STEP]
            there = {*zip(passage, passage[1:])}
            for entry, score in self.search({*passage}):
                shares = [sum(p in there for p in some) / len(some) for some in self.parts(entry)]
                item = self.entries[entry][0]
                if min(shares) >= overlap and (score, *shares) > out.get(item, ()):
                    out[item] = score, *shares
        return out


def contaminated(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id",
                 item_text: str = "text", threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id, item_id, score, question_overlap, answer_overlap``.

    ``score`` is the BM25 score of the passage for the item over the score of
    the item's own text; at least ``threshold`` is retrieved.  Both overlaps
    must reach ``overlap``, counted in pairs of neighbouring words.  Case, marks
    and spacing don't matter.  Null and empty texts, and items of less than
    three words, match nothing; rows without an id are left out; a row
    that repeats a document or an item gives no second row.
    """
    items = items.select(F.col(item).cast("bigint").alias("item"), F.col(item_text).alias("text")).where(
        "item is not null and text is not null").groupBy("item", "text").count().drop("count")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // INDEX_BYTES + 1
    texts = docs.select(F.col(id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where(
        "doc_id is not null and text is not null")
    found = None
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(shards)) == shard).orderBy("item", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value, threshold)
            for batch in batches:
                ids, at = batch.column(0).to_pylist(), 0
                for group in groups(batch.column(1)):
                    rows = [(ids[at + k], i, *x) for k, t in enumerate(group) for i, x in index.matches(t, overlap).items()]
                    at += len(group)
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                         ["doc_id", "item_id", "score", "question", "answer"])

        part = texts.mapInArrow(searched, "doc_id bigint, item_id bigint, score double, question double, answer double")
        found = part if found is None else found.unionByName(part)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "question", "answer")).alias("best"))
    return best.select("doc_id", "item_id", "best.score", F.col("best.question").alias("question_overlap"),
                       F.col("best.answer").alias("answer_overlap"))
