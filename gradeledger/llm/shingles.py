"""Word shingles of texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MASK = (1 << 64) - 1
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def words(text: str) -> list[bytes]:
    """The words between spaces, tabs and line ends, with A-Z in lower case."""
    return text.encode().lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal values stay equal and all others look random."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


class WordHashes(dict):
    """64-bit hash of each word, computed once; the size is bounded by starting anew."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Sets of ``width`` neighbouring words; a text with fewer words is one shingle, one without words has none."""

    def __init__(self, width: int = 5, limit: int = 500_000) -> None:
        self.width, self.limit, self.known = width, limit, WordHashes()
        self.weights = np.array([xxhash.xxh3_64_intdigest(bytes([k])) | 1 for k in range(width)], np.uint64)

    def _hashes(self, found: list[bytes]) -> np.ndarray:
        if len(self.known) > self.limit:
            self.known.clear()
        return np.array(list(map(self.known.__getitem__, found)), np.uint64)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """The distinct shingles of each text, in order of their hashes."""
        out = []
        for text in texts:
            hashes = self._hashes(words(text))
            n, width = len(hashes), min(len(hashes), self.width)
            total = np.full(max(n - self.width + 1, min(n, 1)), width, np.uint64)
            for k in range(width):
                total += hashes[k:k + len(total)] * self.weights[k]
            out.append(np.unique(mixed(total)))
        return out
