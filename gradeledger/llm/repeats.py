"""Remove passages that an earlier document has too, byte by byte.

Every string of 50 bytes has one anchor in it: of its 24-byte strings the one
with the smallest hash.  Neighbouring strings with the same anchor make up a
stretch.  Equal strings have equal anchors, so only stretches around anchors
that several documents share can repeat.

Texts are handled in blocks.  Each block sends one entry for each of its anchors:
the smallest document, and a digest if all stretches around it are the same.
Where all blocks name the same digest, the smallest document has the stretch
first, and no bytes need to move.  All other stretches differ somewhere.  They
are brought together by anchor, and sorting their suffixes shows which strings
are the same and which document has each first.  Around an anchor with very many
different stretches, the strings themselves are brought together, so that no
task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.shingles import mixed
from gradeledger.llm.suffixes import DEPTH, same_starts, words_at
from gradeledger.session import run_folder

ANCHOR = 24
#: Bytes of stretches whose suffixes are sorted at once; those of one anchor stay together.
SHARD_BYTES = 1_000_000
#: Anchors with more different stretches than this are not sorted together.
CROWDED = 20_000
#: Bytes of text in a block, bytes hashed at once (few, to stay in the cache), and bytes of text whose anchors one part compares.
BLOCK_BYTES = 4_000_000
PIECE_BYTES = 100_000
PART_BYTES = 16_000_000

#: Digest of an anchor with different stretches around it.
_DIFFERENT = 0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each stretch the hash of its anchor, a digest of its bytes, and where its first and last string begin.

    ``whole`` marks the places where a string begins that counts.
    """
    if len(data) < DEPTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words, n, width = words_at(data), len(data) - ANCHOR + 1, DEPTH - ANCHOR + 1
    hashes = mixed(words[:n] * _FACTOR + mixed(words[8:n + 8] + np.uint64(7)) * np.uint64(3) + words[16:n + 16])
    hashes = mixed(hashes)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)  # of equal hashes the first
    span = 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = whole[:len(at)]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])))
    last = np.append(first[1:], len(at)) - 1
    first, last = first[whole[first]], last[whole[first]]
    digest = (last - first).astype(np.uint64)
    for places in [*(first + k for k in range(0, 48, 8)), *(last + DEPTH - k for k in range(8, 40, 8))]:
        digest = mixed(digest * _FACTOR + words[places])
    return hashes[at[first]], digest | np.uint64(1), first, last


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, and where each new key begins in that order."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])


def _each(values: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """One value per group, repeated for its members."""
    return np.repeat(values, np.diff(np.append(begins, size)))


class Block(NamedTuple):
    """The texts of a block in a row, and their stretches by anchor; in each group the smallest document is first."""

    ids: np.ndarray
    data: np.ndarray
    edges: np.ndarray
    row: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray  # the part that compares the anchor, and 32 bits that tell it apart there
    begins: np.ndarray
    differs: np.ndarray  # per group: whether its stretches differ


def _texts(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and edges of the texts of a block, always in the same order."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = docs["text"].cast(pa.binary()).to_pylist()
    return docs["doc_id"].to_numpy(), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _block(docs: pa.Table, parts: int) -> Block:
    ids, data, edges = _texts(docs)
    whole = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(data)) >= DEPTH
    found = []
    for at in range(0, max(1, len(data)), PIECE_BYTES):
        piece = slice(at, at + PIECE_BYTES + DEPTH - 1)
        anchor, digest, first, last = anchors(data[piece], whole[piece])
        found.append((anchor, digest, first + at, last + at))
    anchor, digest, first, last = (np.concatenate(column) for column in zip(*found))
    place = mixed(anchor + np.uint64(5))
    place = (((place >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (place & np.uint64(0xFFFFFFFF))).astype(np.int64)
    order, begins = _groups(place)
    anchor, digest, first, last, place = (c[order] for c in (anchor, digest, first, last, place))
    row = np.searchsorted(edges, first, side="right") - 1
    differs = np.logical_or.reduceat(digest != _each(digest[begins], begins, len(order)), begins) if len(order) else np.empty(0, bool)
    return Block(ids, data, edges, row, anchor, digest, first, last, place, begins, differs)


def _lists(key: np.ndarray, columns: dict[str, np.ndarray], name: str) -> pa.Table:
    """One row per key with lists of the values in each column; keys come in order."""
    begins = np.flatnonzero(np.append(True, np.diff(key) != 0)[:len(key)])
    edges = pa.array(np.append(begins, len(key)), pa.int32())
    return pa.table({name: key[begins]} | {k: pa.ListArray.from_arrays(edges, pa.array(c)) for k, c in columns.items()})


def _dealt(parts: int):
    """The anchors of a block, one row per part."""
    def deal(docs: pa.Table) -> pa.Table:
        block = _block(docs, parts)
        place = block.place[block.begins]
        out = _lists((place >> 32).astype(np.int32), {
            "anchor": place.astype(np.int32), "digest": np.where(block.differs, _DIFFERENT, block.digest[block.begins]).astype(np.int64),
            "doc_id": block.ids[block.row[block.begins]]}, "part")
        return out.append_column("block", pa.array(np.full(len(out), docs["block"][0].as_py()), pa.int64()))
    return deal


_DEALT = "part int, anchor array<int>, digest array<bigint>, doc_id array<bigint>, block bigint"


def _answered(part: pa.Table) -> pa.Table:
    """For each block the anchors whose stretch an earlier document of another block has, and those with different stretches."""
    anchor, digest, doc = (np.concatenate([c.flatten().to_numpy() for c in part[name].chunks]) for name in ("anchor", "digest", "doc_id"))
    block = np.repeat(part["block"].to_numpy(), np.concatenate([np.diff(c.offsets.to_numpy()) for c in part["anchor"].chunks]))
    order, begins = _groups(anchor)
    anchor, digest, doc, block = (c[order] for c in (anchor, digest, doc, block))
    met = _each(np.diff(np.append(begins, len(order))) > 1, begins, len(order))
    same = (digest == _each(digest[begins], begins, len(order))) & (digest != _DIFFERENT)
    same = _each(np.logical_and.reduceat(same, begins), begins, len(order))
    later = same & (doc > _each(np.minimum.reduceat(doc, begins), begins, len(order)))
    told = np.flatnonzero(met & (later | ~same))
    told = told[np.argsort(block[told], kind="stable")]
    out = _lists(block[told], {"anchor": anchor[told], "later": later[told]}, "block")
    return out.append_column("part", pa.array(np.full(len(out), part["part"][0].as_py()), pa.int32()))


_ANSWERED = "block bigint, anchor array<int>, later array<boolean>, part int"


def _told(answers: pa.Table, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places an earlier document of another block settles, and which have different stretches elsewhere."""
    settled, differs = np.zeros(len(places), bool), np.zeros(len(places), bool)
    for part, anchor, later in zip(answers["part"].to_pylist(), answers["anchor"].combine_chunks(), answers["later"].combine_chunks()):
        at = np.searchsorted(places, (part << 32) | anchor.values.to_numpy().astype(np.int64) & 0xFFFFFFFF)
        later = later.values.to_numpy(zero_copy_only=False)
        settled[at[later]], differs[at[~later]] = True, True
    return settled, differs


def _placed(parts: int):
    """What is settled about a block, as runs of places where repeated strings begin, and the stretches to compare.

    Of equal stretches in a block only the first brings its bytes.
    """
    def place(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _block(docs, parts)
        size, begins, doc = len(block.place), block.begins, block.ids[block.row]
        settled, differs = _told(answers, block.place[begins])
        differs |= block.differs & (np.maximum.reduceat(doc, begins) > doc[begins] if size else False)
        again = ~_each(differs | block.differs, begins, size) & (_each(settled, begins, size) | (doc > _each(doc[begins], begins, size)))
        again = np.flatnonzero(again)
        again = again[np.argsort(block.first[again])]
        new = np.append(True, block.first[again][1:] != block.last[again][:-1] + 1)[:len(again)]
        runs, ends = again[new], again[np.append(new[1:], True)[:len(again)]]

        compared = np.flatnonzero(_each(differs, begins, size))
        compared = compared[np.lexsort((block.digest[compared], block.anchor[compared]))]
        names = np.stack([block.anchor[compared], block.digest[compared]], axis=1)
        fresh = np.append(True, (names[1:] != names[:-1]).any(axis=1))[:len(compared)]
        raw = block.data.tobytes()
        found = [raw[b:e] if new else None for b, e, new in zip(
            block.first[compared].tolist(), (block.last[compared] + DEPTH).tolist(), fresh.tolist())]
        digests = pa.Array.from_buffers(pa.binary(16), len(compared), [None, pa.py_buffer(names.tobytes())]).cast(pa.binary())

        rows, number = np.append(runs, compared), docs["block"][0].as_py() if len(docs) else 0
        start = block.edges[block.row[rows]]
        none = lambda kind: pa.nulls(len(runs), kind)
        return pa.table({
            "block": pa.array(np.full(len(rows), number), pa.int64()), "row": block.row[rows].astype(np.int32), "doc_id": doc[rows],
            "first": (block.first[rows] - start).astype(np.int32),
            "last": (np.append(block.last[ends], block.last[compared]) - start).astype(np.int32),
            "anchor": pa.chunked_array([none(pa.int64()), pa.array(block.anchor[compared].astype(np.int64))]),
            "digest": pa.chunked_array([none(pa.binary()), digests]),
            "bytes": pa.chunked_array([none(pa.binary()), pa.array(found, pa.binary())])})
    return place


_PLACED = "block bigint, row int, doc_id bigint, first int, last int, anchor bigint, digest binary, bytes binary"


def _first_owners(stretches: list[bytes], owners: np.ndarray) -> pa.Array:
    """For each string of DEPTH bytes in each stretch the smallest owner of a stretch that has it."""
    lengths = np.array([len(s) for s in stretches])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(owners, lengths)
    wanted = np.arange(lengths.sum()) <= np.repeat(starts + lengths - DEPTH, lengths)
    order, groups = same_starts(np.frombuffer(b"".join(stretches), np.uint8), wanted)
    least = np.empty(len(owner), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(np.append(groups, len(order))))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths - DEPTH + 1)), pa.int32()), pa.array(least[wanted]))


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches come in order of their anchors; a shard ends where an anchor does."""
    held: list[pa.Table] = []

    def out(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table):
            found = _first_owners(table["bytes"].to_pylist(), table["owner"].to_numpy())
            yield from pa.table([table["digest"], found], ["digest", "owners"]).to_batches(20_000)

    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(t["bytes"].nbytes for t in held) > SHARD_BYTES:
            table = pa.concat_tables(held)
            keys = table["anchor"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on
            yield from out(table.slice(0, cut))
            held = [table.slice(cut)]
    if held:
        yield from out(pa.concat_tables(held))


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where strings begin that an earlier document has, as runs of neighbouring places."""
    for batch in batches:
        owners = batch.column("owners")
        edges = owners.offsets.to_numpy()
        sizes = np.diff(edges)
        row = np.repeat(np.arange(len(batch)), sizes)
        owner = owners.values.to_numpy()[edges[0]:edges[-1]]
        place = np.arange(len(owner)) - np.repeat(edges[:-1] - edges[0], sizes)
        again = np.flatnonzero(owner < batch.column("doc_id").to_numpy()[row])
        begins = np.append(True, (np.diff(again) > 1) | (np.diff(row[again]) > 0))[:len(again)]
        ends = np.append(begins[1:], True)[:len(again)]
        start = (batch.column("first").to_numpy()[row[again]] + place[again]).astype(np.int32)
        at = row[again[begins]]
        yield pa.RecordBatch.from_arrays([pa.array(batch.column("block").to_numpy()[at]), pa.array(batch.column("row").to_numpy()[at]),
                                          pa.array(start[begins]), pa.array(start[ends])], ["block", "row", "first", "last"])


def _kept(docs: pa.Table, spans: pa.Table) -> pa.Table:
    """What is left of each text of a block."""
    ids, data, edges = _texts(docs)
    change = np.zeros(len(data) + 1, np.int32)
    start = edges[spans["row"].to_numpy()]
    np.add.at(change, start + spans["first"].to_numpy(), 1)
    np.add.at(change, start + spans["last"].to_numpy() + DEPTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for doc, begin, end in zip(ids.tolist(), edges[:-1].tolist(), edges[1:].tolist()):
        part = gone[begin:end]
        runs = int((part[1:] & ~part[:-1]).sum()) + int(part[:1].sum())
        rows.append((doc, end - begin, int(part.sum()), runs, data[begin:end][~part].tobytes()))
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def shared_stretches(texts: DataFrame, parts: int) -> DataFrame:
    """Runs of places whose strings an earlier document has (no ``digest``), and stretches still to be compared.

    ``texts`` has ``block, doc_id, text``.
    """
    blocks = texts.groupBy("block")
    answers = blocks.applyInArrow(_dealt(parts), _DEALT).groupBy("part").applyInArrow(_answered, _ANSWERED)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(_placed(parts), _PLACED)


def first_owners(stretches: DataFrame) -> DataFrame:
    """``digest, owners``: for each string of each of some different stretches the smallest document that has it.

    ``stretches`` has ``anchor, digest, bytes`` and the smallest ``owner`` of each.
    """
    crowded = stretches.groupBy("anchor").count().where(F.col("count") > CROWDED)
    placed = stretches.join(crowded, "anchor", "left_anti").select("anchor", "digest", "bytes", "owner")
    owners = placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted, "digest binary, owners array<bigint>")
    strings = stretches.join(crowded, "anchor", "left_semi").select(
        "digest", "bytes", "owner", F.explode(F.sequence(F.lit(0), F.length("bytes") - DEPTH)).alias("k")).select(
        "digest", "k", "owner", F.substring("bytes", F.col("k") + 1, F.lit(DEPTH)).alias("string"))
    least = strings.groupBy("string").agg(F.min("owner").alias("least"))
    again = strings.join(least, "string").groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("k", "least"))).alias("found"))
    return owners.unionByName(again.select("digest", F.col("found.least").alias("owners")))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text without what a document of smaller id has too.

    A byte goes if any 50-byte string over it also stands in the text of a
    smaller id; strings don't reach over the end of a text.  ``kept`` holds the
    remaining bytes, which may cut a character.  A null text is empty.  Rows
    without an id are left out; rows that repeat an id don't count as smaller
    than each other.  Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)).alias("block"), "doc_id", "text")
    shared_stretches(texts, size // PART_BYTES + 1).write.option("compression", "zstd").parquet(f"{folder}/stretches")
    placed = spark.read.schema(_PLACED).parquet(f"{folder}/stretches")
    compared = placed.where("digest is not null")
    # The same stretch in many documents is sorted once.
    compared.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.min("anchor").alias("anchor"), F.max("bytes").alias("bytes")).write.option(
        "compression", "zstd").parquet(f"{folder}/different")
    owners = first_owners(spark.read.parquet(f"{folder}/different"))
    spans = compared.select("block", "row", "doc_id", "first", "digest").join(owners, "digest").select(
        "block", "row", "doc_id", "first", "owners").mapInArrow(_spans, "block bigint, row int, first int, last int")
    spans = spans.unionByName(placed.where("digest is null").select("block", "row", "first", "last"))
    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        _kept, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
