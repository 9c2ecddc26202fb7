"""Cut texts into chunks that a subword tokenizer treats independently.

Merges of byte-level and sentence-piece vocabularies never cross the border in
front of a single space that stands between two non-space characters.  Texts
are cut there, every distinct chunk is tokenized once, and the results are put
together again by chunk number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 2_000_000
LONG_TEXT = 1_000_000

_BORDER = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
_OTHER_SPACE = re.compile(r"[^\S \n]|▁")


def ranges(sizes: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Begin and end of neighbouring rows whose sizes add up to about ``limit``."""
    group = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    yield from zip(edges[:-1].tolist(), edges[1:].tolist())


def slices(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in arrays of about ``limit`` bytes (null: empty text)."""
    texts = pc.fill_null(texts, "")
    for begin, end in ranges(pc.binary_length(texts), limit):
        yield texts.slice(begin, end - begin)


def groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``limit`` bytes (null: empty text)."""
    for part in slices(texts, limit):
        yield part.to_pylist()


def pieces(text: str, limit: int = LONG_TEXT) -> Iterator[str]:
    """A long text in parts; the space at each border is left out."""
    begin = 0
    while len(text) - begin > limit and (border := _BORDER.search(text, begin + limit)):
        yield text[begin:border.start()]
        begin = border.end()
    yield text[begin:]


def parts(text: str) -> list[str]:
    """The chunks of a text; the space in front of each but the first is left out."""
    odd = ("  " in text or "\n " in text or " \n" in text or text[:1] == " " or text[-1:] == " "
           or _OTHER_SPACE.search(text))
    return _BORDER.split(text) if odd else text.split(" ")


class _Numbers(dict):
    """Number of each distinct chunk; new ones are appended to ``chunks`` behind ``lead``."""

    def __init__(self, chunks: list[str], lead: str = "") -> None:
        super().__init__()
        self.chunks, self.lead = chunks, lead

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self.chunks)
        self.chunks.append(self.lead + chunk)
        return number


class ChunkNumbers:
    """Numbers the distinct chunks of text after text, so that each needs to be tokenized once.

    ``lead`` is put before each chunk that had a space in front.  After
    ``limit`` distinct chunks the numbering begins anew, which bounds memory.
    """

    def __init__(self, lead: str, limit: int = 200_000) -> None:
        self.lead, self.limit, self.chunks = lead, limit, [""] * (limit + 1)

    def number(self, texts: list[str]) -> tuple[int, list[str], np.ndarray, np.ndarray]:
        """The first new number, the new chunks from it on, the numbers of all texts in a row, each text's edges."""
        if len(self.chunks) > self.limit:
            self.chunks = []
            self.spaced = _Numbers(self.chunks, self.lead)
            self.first = _Numbers(self.chunks) if self.lead else self.spaced
        known = len(self.chunks)
        found, edges, size = [np.empty(0, np.int32)], [0], 0
        for text in texts:
            for k, piece in enumerate(pieces(text)):
                words = parts(piece)
                if k == 0:
                    found.append(np.array([self.first[words.pop(0)]], np.int32))
                    size += 1
                found.append(np.array(list(map(self.spaced.__getitem__, words)), np.int32))
                size += len(words)
            edges.append(size)
        return known, self.chunks[known:], np.concatenate(found), np.array(edges)
