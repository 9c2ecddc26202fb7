"""Log-probability of whole documents under a recurrent language model.

Word counts of the whole training corpus give every word its share; a gated
recurrent network says how likely each frequent word, or a rarer word of each
kind, is at its place.  All training texts take part in fitting it: each task
learns from its own texts, and the weights are averaged.  The most frequent
words' counts go to every task; the counts of all others are joined to the
documents' rare words.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.chunks import slices
from gradeledger.llm.recurrent import Network
from gradeledger.session import run_folder

#: The end of a text, which is no word.
END = b""
CLASSES, PER_CLASS = 40, 40
#: The weights are averaged so often, and in so many tasks before the driver does the rest.
ROUNDS, MEANS = 3, 8
#: Bytes of texts that are scored side by side.
SCORED_BYTES = 6_000_000
#: Bytes of different words and their counts that a task holds while it counts.
COUNTED_BYTES = 40_000_000
#: Rare words are told apart by their last character, and by whether all are ASCII.
KINDS = 12
_LAST = {**{c: 0 for c in b"abcdefghijklmnopqrstuvwxyz"}, **{c: 1 for c in b"0123456789"}, ord("."): 2, ord(","): 3, ord("!"): 4}


def kind(word: bytes) -> int:
    return 2 * _LAST.get(word[-1], 0 if word[-1] > 127 else 5) + (not word.isascii())


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, with A-Z in lower case, and where each text's words begin and end among them."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    found = split.flatten()
    real = pc.greater(pc.binary_length(found), 0)  # space at either end of a text leaves an empty word there
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    return found.filter(real), before[split.offsets.to_numpy()]


_BYTES = [bytes([k]) for k in range(256)]
_KIND_OF_LAST = np.array([kind(b) for b in _BYTES], np.int32)


def _kinds(found: pa.Array) -> np.ndarray:
    """The kind of each word."""
    last = pc.index_in(pc.binary_slice(found.cast(pa.binary()), -1, None), pa.array(_BYTES, pa.binary()))
    return _KIND_OF_LAST[last.to_numpy()] | ~pc.string_is_ascii(found).to_numpy(zero_copy_only=False)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts; counted before they leave the task, in parts of bounded size."""
    parts, size, ends = [], 0, 0

    def merged() -> pa.Table:
        sums = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("count", "sum")])
        return pa.table({"word": sums["word"], "count": sums["count_sum"]})

    def out(counts: pa.Table) -> Iterator[pa.RecordBatch]:
        for part in counts.to_batches():
            found, times = part.columns
            yield pa.RecordBatch.from_arrays([found, pa.array(_kinds(found)), times], ["word", "kind", "count"])

    for batch in batches:
        for texts in slices(batch.column(0)):
            found, times = _words(texts)[0].value_counts().flatten()
            parts.append(pa.table({"word": found.cast(pa.string()), "count": times}))
            size, ends = size + parts[-1].nbytes, ends + len(texts)
            if size > COUNTED_BYTES:
                parts = [merged()]
                size = parts[0].nbytes
                if size > COUNTED_BYTES // 2:
                    yield from out(parts[0])
                    parts, size = [], 0
    if parts:
        yield from out(merged())
    yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([-1], pa.int32()), pa.array([ends], pa.int64())], ["word", "kind", "count"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all: the mean of the weights by the number of words that each was learned from."""
    total, words_ = 0.0, 0
    for batch in batches:
        for weights, learned in zip(batch.column(0), batch.column(1).to_pylist()):
            total, words_ = total + np.frombuffer(weights.as_buffer(), np.float32).astype(float) * learned, words_ + learned
    if words_:
        yield _row((total / words_).astype(np.float32), words_)


def _row(weights: np.ndarray, learned: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([learned], pa.int64())], ["weights", "learned"])


def _fit(network: Network, texts: DataFrame, numbers: Callable[[pa.Array], list[np.ndarray]]) -> None:
    """Fit the network in rounds: every task learns from its texts, then all go on from the mean of their weights.

    Each text is gone through once, a part of them in each round; copies are dealt over the rounds by their ids.
    """
    names, shapes = zip(*((name, w.shape) for name, w in network.weights.items()))
    edges = np.cumsum([math.prod(shape) for shape in shapes])[:-1]
    for k in range(ROUNDS):
        sent = texts.sparkSession.sparkContext.broadcast(network)

        def learned(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            model = copy.deepcopy(sent.value)
            count = model.fit(numbers(part) for batch in batches for part in slices(batch.column(0)))
            if count:
                yield _row(np.concatenate([model.weights[name].ravel() for name in names]), count)

        part = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == k)
        schema = "weights binary, learned bigint"
        means = part.select("text").mapInArrow(learned, schema).repartition(MEANS).mapInArrow(_averaged, schema).toArrow()
        for mean in _averaged(iter(means.to_batches())):
            flat = np.frombuffer(mean.column(0)[0].as_py(), np.float32)
            network.weights = {name: w.reshape(shape).copy() for name, shape, w in zip(names, shapes, np.split(flat, edges))}
        sent.unpersist()


def score_documents(docs: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text",
                    frequent: int = 100_000) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per document id.

    Tokens are the words and one end mark.  ``base_score`` adds up log10((c + 1) /
    (N + V + 1)) over the tokens, with c, N and V counted over all of ``training``;
    ``score`` is the model's log10-probability.  The counts of the ``frequent``
    most frequent words are sent to all tasks; the network's weights are fitted
    to all training texts.

    A null text is empty and has only its end mark.  Texts of rows that repeat
    an id add up; rows without an id are one document.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    whole = lambda d: d.select(F.col(id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = whole(training)
    counted = texts.select("text").mapInArrow(_counted, "word string, kind int, count bigint")
    counted.groupBy("word").agg(F.max("kind").alias("kind"), F.sum("count").alias("count")).where("count > 0").write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word string, kind int, count bigint").parquet(f"{folder}/counts")

    head = counts.orderBy(F.desc("count"), "word").limit(frequent).toArrow()
    names, head_counts = head["word"].cast(pa.binary()).to_pylist(), head["count"].to_numpy()
    own = CLASSES * PER_CLASS  # places in the network; the end mark has one even if nothing was seen
    placed = [END, *[w for w in names if w != END][:own - 1]]
    place = {w: k for k, w in enumerate(placed)}
    known = dict(zip(names, head_counts.tolist()))
    by_kind, total, different = np.zeros((KINDS, 2), np.int64), 0, 0
    for of_kind, tokens, kinds in counts.groupBy("kind").agg(F.sum("count"), F.count("*")).collect():
        total, different = total + tokens, different + kinds
        if of_kind < 0:  # the end mark, which may be rarer than the frequent words
            known[END] = tokens
        else:
            by_kind[of_kind] = tokens, kinds
    for w in placed[1:]:  # what is left in each kind once the network's own words are out
        by_kind[kind(w)] -= known[w], 1
    network_counts = np.concatenate([[known.get(w, 0) for w in placed], np.zeros(own - len(placed)), by_kind[:, 0]])
    in_kind = np.log10(by_kind.sum(axis=1) + 1)

    order = [END, *[w for w in names if w != END]]
    seen = np.array([known.get(w, 0) for w in order])
    base = np.log10((seen + 1) / (total + different + 1))
    number = np.array([place.get(w, own + kind(w) if w else 0) for w in order])
    rest = np.array([0.0 if w in place else math.log10(known[w] + 1) - in_kind[kind(w)] for w in order])
    network, sent = Network(network_counts, PER_CLASS, KINDS), spark.sparkContext.broadcast(pa.array(order[1:], pa.binary()).cast(pa.string()))

    def looked_up(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``order`` (-1: a rare word) and network numbers of all tokens, where each text begins;
        then the different rare words and their kinds, and of each rare token its word among them and its text."""
        found, edges = _words(texts)
        places = pc.fill_null(pc.index_in(found, sent.value.cast(found.type)), -2).to_numpy() + 1
        coded = found.filter(pa.array(places < 0)).dictionary_encode()
        rare, codes = coded.dictionary, coded.indices.to_numpy()
        values, kinds = number[places], _kinds(rare)
        values[places < 0] = own + kinds[codes]
        of_text = np.repeat(np.arange(len(texts)), np.diff(edges))[places < 0]
        ends = edges[1:]  # each text's end mark, which has the place and the number 0
        return np.insert(places, ends, 0), np.insert(values, ends, 0), edges[:-1] + np.arange(len(texts)), rare, kinds, codes, of_text

    def numbers(texts: pa.Array) -> list[np.ndarray]:
        """Network numbers of each text's tokens; for these only the network's own words are looked up."""
        found, edges = _words(texts)
        values = pc.fill_null(pc.index_in(found, sent.value[:own - 1].cast(found.type)), -1).to_numpy() + 1
        values[values == 0] = own + _kinds(found.filter(pa.array(values == 0)))
        return np.split(np.insert(values, edges[1:], 0), edges[1:-1] + np.arange(1, len(texts)))

    _fit(network, texts, numbers)
    shared = spark.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1), SCORED_BYTES):
                ids = batch.column(0).slice(at, len(part))
                at += len(part)
                places, values, begins, rare, kinds, codes, of_text = looked_up(part)
                known, add = places >= 0, lambda x: np.add.reduceat(x, begins)
                logs = shared.value.score(np.split(values, begins[1:])) / math.log(10)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.int32()), pa.array(np.diff(begins, append=len(places))),
                     pa.array(add((known & (seen[places] > 0)).astype(np.int64))), pa.array(add(np.where(known, base[places], 0))),
                     pa.array(logs + add(np.where(known, rest[places], 0)))], _NAMES)
                if len(codes):
                    pairs, times = np.unique(of_text * len(rare) + codes, return_counts=True)
                    texts_, words_ = np.divmod(pairs, len(rare))
                    zero = pa.array(np.zeros(len(pairs)))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(texts_)), rare.take(pa.array(words_)), pa.array(kinds[words_]), pa.array(times),
                         pa.array(np.zeros(len(pairs), np.int64)), zero, zero], _NAMES)

    schema = "doc_id bigint, word string, kind int, tokens bigint, n_known bigint, base_score double, score double"
    whole(docs).mapInArrow(scored, schema).write.parquet(f"{folder}/scored")
    parts = spark.read.schema(schema).parquet(f"{folder}/scored")
    count, times = F.coalesce("count", F.lit(0)), F.col("tokens")
    share = F.array(*[F.lit(float(x)) for x in in_kind])[F.col("kind")]
    rare = parts.where("word is not null").join(counts.select("word", "count"), "word", "left").select(
        "doc_id", F.lit(0).alias("tokens"), F.when(count > 0, times).otherwise(0).alias("n_known"),
        (times * (F.log10(count + 1) - math.log10(total + different + 1))).alias("base_score"),
        (times * (F.log10(count + 1) - share)).alias("score"))
    sums = parts.where("word is null").select(rare.columns).unionByName(rare).groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


_NAMES = ["doc_id", "word", "kind", "tokens", "n_known", "base_score", "score"]
