"""Sort suffixes by induction, with one queue of suffixes per first byte.

Only the suffixes at the left ends of rising stretches are compared with each
other.  All others follow from the one behind them: a queue hands out its
suffixes in order, and each puts the suffix before it into the queue of that
one's first byte.  Whole queues are handled at once as arrays.
"""

from __future__ import annotations

import numpy as np

#: Suffixes are told apart by this many bytes at least.
DEPTH = 50


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, first byte highest; past the end stand zeros."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x[:len(data)]


def _keys(words: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    padded = np.concatenate([words, np.zeros(DEPTH + 8, np.uint64)])
    last = np.uint64(64 - 8 * (DEPTH % 8))
    return [padded[places + k] >> (last if k + 8 > DEPTH else np.uint64(0)) for k in range(0, DEPTH, 8)]


class _Queues:
    def __init__(self, text: np.ndarray) -> None:
        self.text, self.waiting = text, [[] for _ in range(256)]

    def put(self, places: np.ndarray) -> None:
        """Append each place to the queue of its byte, in the given order."""
        if len(places):
            first = self.text[places]
            order = np.argsort(first, kind="stable")
            edges = np.searchsorted(first[order], np.arange(257))
            for c in np.flatnonzero(np.diff(edges)):
                self.waiting[c].append(places[order[edges[c]:edges[c + 1]]])

    def take(self, c: int) -> np.ndarray:
        found, self.waiting[c] = self.waiting[c], []
        return np.concatenate(found) if found else np.empty(0, np.int64)


def suffix_order(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All places of ``text`` (bytes), ordered by the suffix that begins there, up to DEPTH bytes."""
    n = len(text)
    if n == 0:
        return np.empty(0, np.int64)
    # A suffix rises if the next different byte is larger; the end counts as smaller than all bytes.
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[1:] > text[:-1], False)[change]
    rises = np.repeat(rises, np.diff(np.append(-1, change)))
    seeds = np.flatnonzero(rises & np.append(False, ~rises[:-1]))
    seeds = seeds[np.lexsort(_keys(words, seeds)[::-1])]

    def before(places: np.ndarray, rising: bool) -> np.ndarray:
        places = places[places > 0] - 1
        return places[rises[places] == rising]

    falling, rising, ready = _Queues(text), _Queues(text), [[] for _ in range(256)]
    by_byte = _Queues(text)
    by_byte.put(seeds)
    falling.put(np.array([n - 1]))  # the last byte falls, and comes first among its like
    for c in range(256):
        while len(found := falling.take(c)):
            ready[c].append(found)
            falling.put(before(found, False))
        falling.put(before(by_byte.take(c), False))
    out = []
    for c in range(255, -1, -1):
        part = []
        while len(found := rising.take(c)):
            part.append(found)
            rising.put(before(found, True))
        fallen = np.concatenate(ready[c]) if ready[c] else np.empty(0, np.int64)
        rising.put(before(fallen[::-1], True))
        out += [*part, fallen[::-1]]
    return np.concatenate(out)[::-1]


def same_starts(text: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places marked in ``wanted`` in suffix order, and where a group with the same DEPTH bytes begins."""
    words = words_at(text)
    order = suffix_order(text, words)
    order = order[wanted[order]]
    differs = np.zeros(len(order), bool)
    for key in _keys(words, order):
        differs[1:] |= key[1:] != key[:-1]
    differs[:1] = True
    return order, np.flatnonzero(differs)
