"""Quality classifier: gradient-boosted trees over simple statistics of a text.

The trees are grown on histograms of binned statistics and stored as complete
binary trees in flat arrays, so that a whole batch of documents walks down all
of them with a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeledger.llm.chunks import groups

#: Kinds of bytes whose share of a text is counted; bytes of characters beyond ASCII are the last kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!", "?", "|",
         "#", "$", "%", "&", "*", "@", "<>[]{}()", "=+/\\_^~`", "'\"-:;"]


def _kind_table() -> np.ndarray:
    table = np.zeros((256, len(KINDS) + 1))
    for k, characters in enumerate(KINDS):
        table[list(characters.encode()), k] = 1
    table[128:, -1] = 1
    return table


def statistics(texts: list[str]) -> np.ndarray:
    """One row of numbers per text: shares of byte kinds, lengths, and how much words and lines repeat."""
    raw = [text.encode() for text in texts]
    counts = np.stack([np.bincount(np.frombuffer(b, np.uint8), minlength=256) for b in raw])
    size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words, lines = [b.split() for b in raw], [b.splitlines() for b in raw]
    n_words, n_lines = (np.array([len(x) for x in xs]) for xs in (words, lines))
    different = [np.array([len(set(x)) for x in xs]) for xs in (words, lines)]
    return np.column_stack([
        counts @ _kind_table() / size, np.log1p(size[:, 0]), size[:, 0] / (n_words + 1), size[:, 0] / (n_lines + 1),
        different[0] / (n_words + 1), different[1] / (n_lines + 1), counts.max(axis=1) / size[:, 0]])


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: the children of node i are 2i + 1 and 2i + 2; a node without a split sends all left."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.start)
        rows, depth = np.arange(len(values)), int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(values), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 48, rate: float = 0.2,
         penalty: float = 2.0) -> Trees:
    """Fit boosted trees by logistic loss; without labels of both kinds every score is the smoothed share of ones."""
    n, width = values.shape
    start = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    features, thresholds = np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf)
    leaves = np.zeros((trees, 2**depth))
    if not 0 < labels.sum() < n:
        return Trees(features[:0], thresholds[:0], leaves[:0], start)
    cuts = np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, values[:, k]) for k, c in enumerate(cuts)])
    total = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = node - first
            gain_best, choice = np.full(count, 1e-6), np.full((count, 2), -1)
            for k in range(width):
                at = local * bins + binned[k]
                g, h = (np.bincount(at, w, count * bins).reshape(count, bins).cumsum(axis=1) for w in (slope, curve))
                left = g**2 / (h + penalty)
                right = (g[:, -1:] - g)**2 / (h[:, -1:] - h + penalty)
                gain = left + right - g[:, -1:]**2 / (h[:, -1:] + penalty)
                cut = gain[:, :-1].argmax(axis=1)
                better = gain[np.arange(count), cut] > gain_best
                gain_best[better] = gain[np.arange(count), cut][better]
                choice[better] = np.column_stack([np.full(count, k), cut])[better]
            for i, (k, cut) in enumerate(choice):
                if k >= 0:
                    features[t, first + i], thresholds[t, first + i] = k, cuts[k, cut]
            node = 2 * node + 1 + (values[np.arange(n), features[t, node]] > thresholds[t, node])
        leaf = node - (2**depth - 1)
        g, h = (np.bincount(leaf, w, 2**depth) for w in (slope, curve))
        leaves[t] = rate * g / (h + penalty)
        total += leaves[t, leaf]
    return Trees(features, thresholds, leaves, start)


def _statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = [statistics(group).tolist() for group in groups(batch)]
        yield pa.array([row for rows in found for row in rows], pa.list_(pa.float64()))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000, id: str = "doc_id", text: str = "text",
        label: str = "quality") -> Trees:
    """Trees fitted on at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has the id and a label of 0 or 1; null labels and ids are left
    out.  Only the statistics of the sample reach the driver.
    """
    known = labels.select(F.col(id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    measure = F.arrow_udf(_statistics, "array<double>")
    measured = docs.select(F.col(id).alias("_id"), measure(F.coalesce(F.col(text), F.lit(""))).alias("_values"))
    sample = measured.join(known, "_id").orderBy(F.xxhash64("_id"), "_id", "_label").limit(rows).select("_values", "_label").toArrow()
    labels_ = sample["_label"].to_numpy().astype(float)
    width = len(KINDS) + 7
    return grow(np.array(sample["_values"].to_pylist(), float).reshape(-1, width), labels_)


def score(trees: Trees, text: Column) -> Column:
    """The chance, 0 to 1, that a text is of good quality; a null text counts as empty."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [trees.scores(statistics(group)) for group in groups(batch)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return scored(F.coalesce(text, F.lit("")))
