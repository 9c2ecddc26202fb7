"""Exact top-k search by inner product with MaxScore over shards of vectors.

Each vector component is a term: its postings are the vectors where the
component is not zero, with the value as weight.  A query bounds what each term
can add to a score.  Terms whose bounds together stay below the k-th best score
so far are non-essential: a vector found only there can't reach the result.
The search goes through the postings of the essential terms, then probes the
others from the strongest down, as long as a vector can still compete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.session import run_folder

_PACKED = "ids binary, width int, weights binary"


class Shard:
    """Postings of up to a few thousand integer vectors, and the largest and smallest weight of each term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.terms = ids, np.ascontiguousarray(vectors.T)
        self.by_weight = np.argsort(self.terms, axis=1, kind="stable")
        self.low, self.high = self.terms.min(axis=1, initial=0), self.terms.max(axis=1, initial=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to the smaller id."""
        width = min(len(query), len(self.terms))
        query, terms = query[:width], self.terms[:width]
        open_ = self.ids != query_id
        bounds = np.maximum(query * self.low[:width], query * self.high[:width])
        weak = np.argsort(bounds)
        rows, scores = np.flatnonzero(open_), None
        if width and len(rows) > k:
            # The heads of the strongest term's postings give a first k-th best score.
            strong = self.by_weight[weak[-1]]
            heads = strong[-8 * k:] if query[weak[-1]] > 0 else strong[:8 * k]
            heads = heads[open_[heads]]
            if len(heads) >= k:
                least = np.partition(query @ terms[:, heads], -k)[-k]
                reach = np.cumsum(bounds[weak])
                split = np.searchsorted(reach, least)  # these together stay below it
                essential, others = weak[split:], weak[:split]
                if split:
                    found = ((terms[essential] * query[essential, None]) > 0).any(axis=0)
                    rows = np.flatnonzero(open_ & found)
                scores = query[essential] @ terms[np.ix_(essential, rows)]
                for j in range(len(others) - 1, -1, -1):
                    still = scores + reach[j] >= least
                    rows, scores = rows[still], scores[still]
                    scores = scores + query[others[j]] * terms[others[j], rows]
        if scores is None:
            scores = query @ terms[:, rows]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _unpack(ids: bytes, width: int, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(weights, np.int64).reshape(len(numbers), width)


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors (id, weights) in blocks of up to ``rows``; shorter vectors are filled up with zeros."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), rows):
                ids, weights = batch.slice(begin, rows).columns
                sizes = weights.value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(ids), sizes.max(initial=0)), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = weights.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_numpy().tobytes()], pa.binary()), pa.array([matrix.shape[1]], pa.int32()),
                     pa.array([matrix.tobytes()], pa.binary())], ["ids", "width", "weights"])

    return vectors.mapInArrow(packed, _PACKED)


def _best(results: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192,
          query_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: ``query_id, rank, vec_id, score``.

    Both inputs have two columns: an id (long) and the weights (array of long).
    A vector never answers the query of the same id.  Components missing at the
    end of a shorter vector count as zero.  Rows without an id or weights, or
    with a null weight, take no part.  A repeated vector row is a candidate each
    time; of queries with the same id the one with the smallest weights counts.
    Scores are 64-bit integers.

    Every shard meets every block of queries, so the work is their product;
    shards return only their own best, which are merged per query.
    """
    named = [d.toDF("id", "weights").where("id is not null and forall(weights, x -> x is not null)")
             for d in (vectors, queries)]
    # Written once: each task that holds shards reads all blocks.
    folder = run_folder(vectors.sparkSession, "query-blocks")
    distinct = named[1].groupBy("id").agg(F.min("weights").alias("weights"))
    _pack(distinct, query_rows).write.parquet(folder)
    blocks = vectors.sparkSession.read.schema(_PACKED).parquet(folder).toDF("query_ids", "query_width", "query_weights")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, shard = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["ids"], row["weights"]) != known:
                    known = row["ids"], row["weights"]
                    shard = Shard(*_unpack(row["ids"], row["width"], row["weights"]))
                ids, weights = _unpack(row["query_ids"], row["query_width"], row["query_weights"])
                found = [shard.top(i, q, k) for i, q in zip(ids, weights)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]))], ["query_id", "vec_id", "score"])

    # A stated set of queries against all rows, in blocks: few large rows on both sides.
    pairs = _pack(named[0], shard_rows).crossJoin(blocks)
    found = pairs.mapInArrow(searched, "query_id bigint, vec_id bigint, score bigint")
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Id and floor(scale * x) of each component; vectors that hold a null or non-finite component are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & finite).select(
        F.col(id).cast("bigint").alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("weights"))
