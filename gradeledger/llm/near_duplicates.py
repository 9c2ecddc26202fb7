"""Groups of near-duplicate documents by MinHash.

Each document's word shingles are reduced to many minima of universal hash
functions.  Documents that agree in a whole band of minima are candidates; they
are grouped first, and within each group all pairs are compared, by signature
and then by their full shingle sets.  Groups too large for one task are cut into
blocks that meet pairwise.  Only as many links leave a comparison as are needed
to connect what is linked, so that no group emits all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.chunks import groups
from gradeledger.llm.components import connected_components
from gradeledger.llm.shingles import Shingler, mixed
from gradeledger.session import run_folder

#: 32 bands of 4 minima miss a pair of similarity 0.75 once in 190,000 times.
BANDS, ROWS = 32, 4
#: Signatures that agree in less than this share can't belong to similar sets (over six standard deviations off).
AGREE = 0.5
#: Documents and shingles that one comparison holds at most, where single documents allow it.
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1_000_000

_SKETCH = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature binary"


class MinHash:
    def __init__(self, size: int = BANDS * ROWS) -> None:
        random = np.random.default_rng(20240229)
        self.factors = random.integers(1, 2**63, size, np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = random.integers(0, 2**63, size, np.uint64)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each non-empty set the minimum of each hash function (multiply-shift, 32 bits)."""
        starts = np.cumsum([0, *map(len, sets[:-1])])
        values, out = np.concatenate(sets), np.empty((len(self.factors), len(sets)), np.uint32)
        for k, (factor, offset) in enumerate(zip(self.factors, self.offsets)):
            out[k] = np.minimum.reduceat((values * factor + offset) >> np.uint64(32), starts)
        return out.T


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band; equal keys mean equal minima in the same band."""
    bands = minima.reshape(len(minima), BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k] + np.uint64(1))
    return keys.astype(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler, hashes = Shingler(), MinHash()
    for batch in batches:
        ids, at = batch.column(0), 0
        for texts in groups(batch.column(1)):
            sets = shingler.sets(texts)
            full = [s for s in sets if len(s)]
            minima = hashes.minima(full) if full else np.empty((0, BANDS * ROWS), np.uint32)
            keys, signs = iter(band_keys(minima)), iter(minima.astype(np.uint8))
            yield pa.RecordBatch.from_arrays([
                ids.slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([next(signs).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "digest", "bands", "signature"])
            at += len(texts)


def candidate_pairs(signatures: np.ndarray) -> np.ndarray:
    """Square matrix: which signatures agree well enough."""
    return np.stack([(signatures == one).mean(axis=1) >= AGREE for one in signatures])


def links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square matrix: whose intersection is at least ``percent`` hundredths of the union, by full sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1  # only these can lie in an intersection
    renumbered = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], renumbered[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common, width = np.zeros((len(sets), len(sets))), max(1, 8_000_000 // len(sets))
    for begin in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        has = np.zeros((len(sets), min(width, int(shared.sum()) - begin)), np.float32)
        has[owner[part], column[part] - begin] = 1
        common += has @ has.T
    sizes = np.array([len(s) for s in sets])
    return (100 * common >= percent * (sizes[:, None] + sizes - common)) | np.eye(len(sets), dtype=bool)


def _linked(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        signatures = np.stack([np.frombuffer(s, np.uint8) for s in table["signature"].to_pylist()])
        near = candidate_pairs(signatures)
        rows = np.flatnonzero(near.sum(axis=1) > 1)
        if not len(rows):
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64())})
        order = rows[np.argsort(ids[rows])]
        sets = table["shingles"]
        linked = links([np.frombuffer(sets[int(k)].as_buffer(), np.uint64) for k in order], percent)
        # Each document takes the smallest place among its neighbours' until nothing changes.
        root = np.arange(len(order))
        while True:
            least = np.where(linked, root, len(order)).min(axis=1)
            least = least[least]
            if (least == root).all():
                break
            root = least
        moved = root != np.arange(len(order))
        return pa.table({"u": ids[order[moved]], "v": ids[order[root[moved]]]})

    return compare


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if the sets of their five-word shingles have at least
    ``percent`` hundredths of their union in common.  ``component_id`` is the
    smallest id that a document reaches over links, itself included; ``kept``
    marks the document that has this id.  A null or empty text has no shingles
    and no links.  Rows without an id are left out; a row that repeats an id is
    one more version of that document.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where(
        "doc_id is not null")
    texts.mapInArrow(_sketched, _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(_SKETCH).parquet(f"{folder}/sketches")

    # Equal sets are one class from here on, under its smallest id.
    classes = sketches.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    keys = classes.select("first_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("first_id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups_ = connected_components(keys.join(buckets, "key").where("first_id > least").select("first_id", "least"))
    members = groups_.unionByName(groups_.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(sketches.withColumnRenamed("doc_id", "node").groupBy("node").agg(
        F.max(F.struct("n_shingles", "signature")).alias("sketch")), "node").select("node", "component", "sketch.*")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / (BLOCK_DOCS // 2), F.sum("n_shingles") / (BLOCK_SHINGLES // 2)) / 2).alias("half"))
    # One block if all fits, else each block of half the size meets every other.
    blocks = blocks.select("component", F.when(F.col("half") > 1, 2 * F.col("half")).otherwise(1).alias("blocks"))
    placed = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    found = texts.join(placed.hint("shuffle_hash"), F.col("doc_id") == F.col("node"))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            at = 0
            for group in groups(batch.column("text")):
                sets = pa.array([s.tobytes() for s in shingler.sets(group)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(group)).columns[1:], sets],
                                                 [*batch.schema.names[1:], "shingles"])
                at += len(group)

    sets = found.select("text", "doc_id", "component", "blocks", "own", "signature").mapInArrow(
        with_sets, "doc_id bigint, component bigint, blocks bigint, own bigint, signature binary, shingles binary")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("own")) | (F.col("blocks") == 1))
    meeting = sets.select("*", F.explode(others).alias("other")).select(
        "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc_id", "signature", "shingles")
    linked = connected_components(meeting.groupBy("component", "a", "b").applyInArrow(_linked(percent), "u bigint, v bigint"))

    final = classes.select("digest", "first_id").join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("least"))
    named = sketches.select("doc_id", "n_shingles", "digest").join(final, "digest", "left")
    component = F.coalesce("least", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
