"""Phrases whose words stand together far more often than apart, per language.

Every place where a phrase can begin is a pointer to the words from there on.
Pointers are dealt to parts by their leading words, so that equal phrases meet,
and each part sorts its pointers by a three-way quicksort over one word after
the other: the pointers with the same word form a partition, whose size is the
count of the phrase so far, and partitions too small to matter are dropped
unsorted.  A word frequent enough to crowd a part is no reason for pointers to
meet; they are dealt by the next word as well, and counts of phrases made of such
words only are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.llm.chunks import ranges
from gradeledger.llm.shingles import mixed
from gradeledger.session import run_folder

LONGEST = 4
UNDETERMINED = "und"
#: Words whose pointers one part sorts, and bytes of text that are numbered at once.
PART_WORDS = 2_000_000
BLOCK_BYTES = 8_000_000

_LONG_TEXT = 4_000_000
_END = b"."
#: A-Z in lower case, marks that end a piece as line ends.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else 10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))


def _stretches(text: bytes) -> Iterator[bytes]:
    """A cleaned text, cut between pieces where it is long."""
    begin = 0
    while len(text) - begin > _LONG_TEXT and (end := text.find(b"\n", begin + _LONG_TEXT)) >= 0:
        yield text[begin:end]
        begin = end
    yield text[begin:]


class _Words(dict):
    """Numbers of one language's words in a list that all languages share; 0 is the end of a piece."""

    def __init__(self, language: str, terms: list[tuple[str, bytes]]) -> None:
        super().__init__({_END: 0})
        self.language, self.terms = language, terms

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.terms)
        self.terms.append((self.language, word))
        return number


def numbered(languages: list[str], texts: list[str]) -> tuple[list[tuple[str, bytes]], np.ndarray]:
    """The different words of some texts, and all texts in a row as numbers of those words, with 0 between pieces."""
    terms, known, found = [("", b"")], {}, [np.zeros(1, np.int32)]
    for language, text in zip(languages, texts):
        words = known.get(language) or known.setdefault(language, _Words(language, terms))
        for stretch in _stretches(text.encode().translate(_CLEAN)):
            found.append(np.array(list(map(words.__getitem__, stretch.replace(b"\n", b" . ").split())), np.int32))
        found.append(np.zeros(1, np.int32))
    return terms, np.concatenate(found)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[str, bytes]], np.ndarray]]:
    for batch in batches:
        for begin, end in ranges(pc.binary_length(batch["text"]), BLOCK_BYTES):
            rows = batch.slice(begin, end - begin)
            yield numbered(rows["language"].to_pylist(), rows["text"].to_pylist())


def _codes(terms: list[tuple[str, bytes]]) -> np.ndarray:
    """A 64-bit hash of each word and its language; 0 for the end of a piece."""
    return np.array([0] + [xxhash.xxh3_64_intdigest(b"%s\n%s" % (language.encode(), word)) for language, word in terms[1:]], np.uint64).view(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for terms, found in _blocks(batches):
        yield pa.RecordBatch.from_arrays([
            pa.array([language for language, _ in terms[1:]], pa.string()), pa.array([word for _, word in terms[1:]], pa.binary()).cast(pa.string()),
            pa.array(_codes(terms)[1:]), pa.array(np.bincount(found, minlength=len(terms))[1:])], ["language", "word", "code", "n"])


def pointers(found: np.ndarray) -> np.ndarray:
    """The words from each place on, one row for each of ``LONGEST`` places, 0 after the end of the piece; single words are left out."""
    rows = np.zeros((LONGEST, len(found)), found.dtype)
    rows[0] = found
    for k in range(1, LONGEST):
        rows[k, :-k] = np.where(rows[k - 1, :-k] > 0, found[k:], 0)
    return rows[:, rows[1] > 0]


def _dealt(batches: Iterator[pa.RecordBatch], parts: int, crowding: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted pointers of each block, one row per part they belong to."""
    for terms, found in _blocks(batches):
        codes, rows = _codes(terms), pointers(found)
        crowded, spread = np.isin(codes, crowding), mixed(codes.view(np.uint64))
        meet, going, whole = spread[rows[0]], crowded[rows[0]], np.zeros(rows.shape[1], np.uint64)
        for k in range(LONGEST):
            whole = mixed(whole * np.uint64(31) + spread[rows[k]])
            if k:
                meet = np.where(going, mixed(meet * np.uint64(31) + spread[rows[k]]), meet)
                going &= crowded[rows[k]]
        part = (meet % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((whole, part))
        rows, part = rows[:, order], part[order]
        new = np.ones(len(part), bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0) | (part[1:] != part[:-1])
        first = np.flatnonzero(new)
        table = np.vstack([rows[:, first], np.diff(first, append=len(part)).astype(np.int32)])
        edges = np.flatnonzero(np.diff(part[first], prepend=-1, append=-1))
        for begin, end in zip(edges[:-1], edges[1:]):
            used, words = np.unique(table[:-1, begin:end], return_inverse=True)
            cells = np.concatenate([words.ravel(), table[-1, begin:end]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(part[first[begin:begin + 1]]), pa.array([codes[used]], pa.list_(pa.int64())),
                                              pa.array([cells], pa.list_(pa.int32()))], ["part", "codes", "cells"])


def frequent(rows: np.ndarray, counts: np.ndarray, least: int, crowded: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Phrases of two words and more that occur ``least`` times, by three-way quicksort of the pointers in ``rows``.

    Of phrases that consist of ``crowded`` words only, every count is given.
    """
    crowds = crowded.any()
    waiting = [(np.arange(rows.shape[1]), 0, (), True)]
    while waiting:
        at, depth, phrase, partial = waiting.pop()
        words, weights = rows[depth, at], counts[at]
        pivot = words[len(words) // 2]
        for side in (words < pivot, words > pivot):
            if weights[side].sum() >= least or partial and crowds and crowded[words[side]].any():
                waiting.append((at[side], depth, phrase, partial))
        same = words == pivot
        count, partial = int(weights[same].sum()), partial and crowded[pivot]
        if pivot and (count >= least or partial):
            longer = (*phrase, int(pivot))
            if depth:
                yield longer, count
            if depth + 1 < LONGEST:
                waiting.append((at[same], depth + 1, longer, partial))


def _sorted(part: pa.Table, least: int, crowding: np.ndarray) -> pa.Table:
    part = part.combine_chunks()
    codes, place = np.unique(np.concatenate([row.values.to_numpy() for row in part["codes"]] + [np.zeros(1, np.int64)]), return_inverse=True)
    # The end of a piece must be number 0.
    end = int(np.searchsorted(codes, 0))
    number = np.arange(len(codes), dtype=np.int32)
    number[[0, end]] = number[[end, 0]]
    place, codes = number[place], codes[number]
    tables, begin = [], 0
    for row, known in zip(part["cells"], part["codes"]):
        cells = row.values.to_numpy().reshape(LONGEST + 1, -1)
        tables.append(np.vstack([place[begin:begin + len(known)][cells[:-1]], cells[-1:]]))
        begin += len(known)
    table = np.concatenate(tables, axis=1)
    found = list(frequent(table[:-1], table[-1].astype(np.int64), least, np.isin(codes, crowding)))
    return pa.table({"phrase": pa.array([codes[list(phrase)] for phrase, _ in found], pa.list_(pa.int64())),
                     "n": pa.array([count for _, count in found], pa.int64())})


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``phrase`` (an array of word codes) and ``n`` for every phrase of one to four words that occurs ``least`` times.

    The driver learns the codes of words that would crowd a part: at most four for each part.
    """
    total = words.agg(F.sum("n")).first()[0] or 0
    parts = max(1, -(-total // PART_WORDS))
    crowding = words.where(F.col("n") > PART_WORDS // 4).select("code").toArrow()["code"].to_numpy()
    dealt = docs.mapInArrow(lambda batches: _dealt(batches, parts, crowding), "part int, codes array<bigint>, cells array<int>")
    counted = dealt.groupBy("part").applyInArrow(lambda part: _sorted(part, least, crowding), "phrase array<bigint>, n bigint")
    single = words.select(F.array("code").alias("phrase"), "n")
    return counted.groupBy("phrase").agg(F.sum("n").alias("n")).union(single).where(F.col("n") >= least)


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of several words with the parts at their weakest cut, without those nearly always inside a longer one."""
    several = phrases.where(F.size("phrase") > 1)
    cut = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1))).select(
        "phrase", F.col("n").alias("a"), "k", F.slice("phrase", F.lit(1), F.col("k")).alias("first"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("rest"))
    parts = cut.join(phrases.toDF("first", "l"), "first").join(phrases.toDF("rest", "r"), "rest")
    exact = parts.withColumn("score", F.expr("(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)"))
    weakest = exact.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("phrase", "a", "cut.*")
    size = F.size("phrase")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda width: F.transform(
        F.sequence(F.lit(1), size - width + 1), lambda begin: F.slice("phrase", begin, width))))
    around = several.where(size > 2).select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = 100 * F.coalesce("longer", F.lit(0)).cast("decimal(19,0)") < 80 * F.col("a").cast("decimal(19,0)")
    return weakest.join(around, "phrase", "left").where(kept).drop("longer", "k")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    Words stand between spaces and tabs; phrases don't reach beyond the marks
    ``.,;:!?`` and line ends.  ``a`` counts the phrase, ``l`` and ``r`` its two
    parts at the cut where they belong together least, ``n`` all words of the
    language, and ``score`` is two million times a / (l + r), rounded down.
    Phrases that occur fewer than ``least`` times are left out, and so are those
    of which 80 % and more stand inside one longer phrase.  Null texts are empty; a
    null language is ``und``.  Repeated rows count as often as they occur.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(F.col(language).cast("string"), F.lit(UNDETERMINED)).alias("language"), F.col(text).alias("text")).where("text is not null")
    counts = rows.mapInArrow(_word_counts, "language string, word string, code bigint, n bigint")
    counts.groupBy("language", "word", "code").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    phrase_counts(rows, words, least).write.parquet(f"{folder}/phrases")
    best = scored(spark.read.parquet(f"{folder}/phrases"))
    spelled = best.select("*", F.posexplode("phrase").alias("place", "code")).join(words.where(F.col("n") >= least).select("code", "language", "word"), "code")
    named = spelled.groupBy("phrase", "a", "l", "r", "score", "language").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = named.withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(words.groupBy("language").agg(F.sum("n").alias("n")), "language").select(
        F.col("language").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
