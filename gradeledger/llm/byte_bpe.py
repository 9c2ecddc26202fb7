"""Byte-level BPE encoding and decoding with batched array operations.

The symbols of many words lie in one flat array.  Each round looks up every
neighbouring pair by binary search in the sorted pair keys, and merges the pair
of lowest rank in each word, until no word has a known pair left.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm import chunks

#: How byte-level vocabularies split texts into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Tokens that are decoded at once; bounds the memory of a task.
GROUP_TOKENS = 1_000_000
_NONE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(hidden)) for b in range(256)]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each range, all in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class ByteBPE:
    """A byte-level tokenizer read from the JSON format of the tokenizers library."""

    def __init__(self, definition: bytes) -> None:
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer or an added first space is supported")
        vocab = model["vocab"]
        characters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in characters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        # A token that two merges can make may allow a better pair at once: then merge one pair at a time.
        self.one_way = len(np.unique(self.merged)) == len(pairs)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.specials = regex.compile(f"({names})") if names else None
        byte_of = {c: b for b, c in enumerate(characters)}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(t) for t in table], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        # Tokens of the chunks met so far: all in a row, and where each chunk's begin.
        self.seen, self.ids, self.edges = chunks.ChunkNumbers(" "), np.empty(0, np.int64), np.zeros(1, np.int64)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, and the number of tokens of each; ``data`` holds the words' bytes in a row."""
        ids, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            key = np.append(ids[:-1] * self.size + ids[1:], -1)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            inside = np.append(word[1:] == word[:-1], False)
            rank = np.where(inside & (self.keys[at] == key), self.ranks[at], _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            open_ = best < _NONE
            ready.append((word[~open_], ids[~open_]))
            hits = np.flatnonzero((rank == best) & open_)
            if not len(hits):
                break
            if self.one_way:  # of pairs that overlap, as in "aaa", every second one counts
                place = np.arange(len(hits))
                begins = np.append(True, np.diff(hits) != 1)
                hits = hits[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            else:
                hits = hits[np.append(True, np.diff(word[hits]) != 0)]
            ids[hits] = self.merged[at[hits]]
            open_[hits + 1] = False
            ids, word = ids[open_], word[open_]
        if not ready:
            return np.empty(0, np.int64), np.zeros(len(lengths), np.int64)
        word, ids = (np.concatenate(x) for x in zip(*ready))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts without special tokens, in a row, and the number of each text's."""
        known, new, numbers, text_edges = self.seen.number(texts)
        words = [WORDS.findall(chunk) for chunk in new]
        lengths = np.array([len(w.encode()) for ws in words for w in ws], np.int64)
        ids, counts = self.merge(np.frombuffer("".join(new).encode(), np.uint8), lengths)
        # From counts per word to ranges per chunk, then to every place where the chunk stands.
        by_word = np.append(0, np.cumsum(counts))
        edges = by_word[np.append(0, np.cumsum([len(ws) for ws in words], dtype=np.int64))]
        self.ids = np.append(self.ids[:self.edges[known]], ids)
        self.edges = np.append(self.edges[:known], edges + self.edges[known])
        sizes = np.diff(self.edges)[numbers]
        totals = np.append(0, np.cumsum(sizes))
        return self.ids[spread(self.edges[numbers], sizes)], np.diff(totals[text_edges])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each text.

        Special tokens written out in a text give their own id, as in the library.
        """
        if not self.specials or not any(name in text for name in self.special for text in texts):
            return self.encode_plain(texts)
        split = [self.specials.split(text) for text in texts]
        flat = [part for parts in split for part in parts]
        special = np.array([self.special.get(part, -1) for part in flat])
        ids, counts = self.encode_plain([part if s < 0 else "" for part, s in zip(flat, special)])
        slots = np.where(special < 0, counts, 1)
        out = np.repeat(special, slots)
        out[np.repeat(special < 0, slots)] = ids
        totals = np.append(0, np.cumsum(slots))
        return out, np.diff(totals[np.append(0, np.cumsum([len(parts) for parts in split]))])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of token ids given in a row; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        ids = np.where((ids >= 0) & (ids < len(self.lengths)), ids, len(self.lengths))
        lengths, starts = np.append(self.lengths, 0)[ids], np.append(self.starts, 0)[ids]
        data = self.bytes[spread(starts, lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def _listed(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids.astype(np.int32)))


def _tokenizer(docs: DataFrame, path: str):
    with open(path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds ``ids``, the token ids (array of int) of each whole text; a null or empty text gives an empty array.

    A column that has the name already is replaced; all other columns and rows stay as they are.
    """
    model = _tokenizer(docs, tokenizer)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBPE(model.value)
        for batch in batches:
            found = [_listed(*bpe.encode(group)) for group in chunks.groups(batch)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, encoded(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds ``text``, the text that the token ids stand for; null ids give an empty text."""
    model = _tokenizer(docs, tokenizer)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBPE(model.value)
        for batch in batches:
            found = [pa.array([], pa.string())]
            for begin, end in chunks.ranges(batch.value_lengths(), GROUP_TOKENS):
                group = batch.slice(begin, end - begin)
                found.append(pa.array(bpe.decode(group.flatten().to_numpy(), np.diff(group.offsets.to_numpy())), pa.string()))
            yield pa.concat_arrays(found)

    return docs.withColumn(text, decoded(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
