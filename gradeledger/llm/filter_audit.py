"""What each of five text filters removes, in every order in which they could run.

One pass counts the documents of each part by the set of filters they fail.
Those 32 counts are a 2x2x2x2x2 tensor, and every figure of every step of every
order is one contraction of it: along each filter's axis the documents that
pass, that fail, or all of them are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short, repetitive, many capitals, symbols, copy of an earlier document.
FILTERS = "ABCDE"

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_PARTS_AT_ONCE = 64
_RESULT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
           "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def _text_failures(text: Column, words: Column) -> list[Column]:
    """Whether a text fails the filters that look at nothing but the text."""
    n_words = F.size(words)
    return [n_words < 50,
            100 * F.size(F.array_distinct(words)) < 65 * n_words,
            100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 5 * F.char_length(text),
            text.rlike("[#$%&*|]")]


def _selectors() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every order and step, and for each figure what it selects along each axis at that step."""
    steps = [("".join(order), k) for order in permutations(FILTERS) for k in range(len(FILTERS))]
    figures = {name: [] for name in ("kept", "removed", "fails", "unique_fails")}
    for order, k in steps:
        before, now = order[:k], order[k]
        figures["kept"].append([_PASS if f in before or f == now else _ALL for f in FILTERS])
        figures["removed"].append([_PASS if f in before else _FAIL if f == now else _ALL for f in FILTERS])
        figures["fails"].append([_FAIL if f == now else _ALL for f in FILTERS])
        figures["unique_fails"].append([_FAIL if f == now else _PASS for f in FILTERS])
    return steps, {name: np.array(rows, np.int64).transpose(1, 0, 2) for name, rows in figures.items()}


def contract(counts: np.ndarray) -> pd.DataFrame:
    """All figures of ``counts``: one 2x2x2x2x2 tensor per part for all, for good and for toxic documents."""
    steps, selectors = _selectors()
    total = lambda name, of: np.einsum("pabcde,sa,sb,sc,sd,se->ps", counts[:, of], *selectors[name], optimize=True)
    removed, fails = total("removed", 0), total("fails", 0)
    now = np.array([FILTERS.index(order[k]) for order, k in steps])
    shapley = np.stack([removed[:, now == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)[:, now]
    figures = {"kept": total("kept", 0), "removed": removed, "redundant": fails - removed, "unique_fails": total("unique_fails", 0),
               "good_lost": total("removed", 1), "toxic_lost": total("removed", 2), "shapley": shapley}
    orders = {"filter_order": [order for order, _ in steps] * len(counts), "step": [k + 1 for _, k in steps] * len(counts)}
    return pd.DataFrame(orders | {name: values.ravel() for name, values in figures.items()})


def _contracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin in range(0, len(batch), _PARTS_AT_ONCE):
            rows = batch.iloc[begin:begin + _PARTS_AT_ONCE]
            counts = np.zeros((len(rows), 3, 2 ** len(FILTERS)), np.int64)
            for k, found in enumerate(rows["counts"]):
                for cell in found:
                    counts[k, :, cell["fails"]] = cell["documents"], cell["good"], cell["toxic"]
            result = contract(counts.reshape(len(rows), 3, *[2] * len(FILTERS)))
            result.insert(0, "part", np.repeat(rows["part"].to_numpy(), len(result) // len(rows)))
            yield result


def failures(docs: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per document: ``id``, ``part`` and ``fails``, a number whose bits are the filters it fails, A the highest.

    A null text is empty, a null part the empty string.  A document is a copy
    if a smaller id has the same text; one without an id is none.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    bits = sum((F.when(failed, 2 ** (4 - k)).otherwise(0) for k, failed in enumerate(_text_failures(F.col("text"), F.col("words")))), F.lit(0))
    rows = rows.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), bits.alias("fails"))
    # The id is part of the join key, so that a text with very many copies stays spread out.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["digest", "id"], "left").select("id", "part", (F.col("fails") + copy.cast("int")).alias("fails"))


def audit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """For each part of the documents, order of the filters and step, how many documents the step removes and keeps.

    ``labels`` has the id, ``quality`` and ``toxic``; a document counts as good
    or toxic if any of its labels says 1.  Repeated rows of ``docs`` count as
    often as they occur; without documents there are no rows.
    """
    marks = labels.groupBy(F.col(id).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = failures(docs, id, text, part).join(marks, "id", "left")
    cells = marked.groupBy("part", "fails").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    tensors = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", "good", "toxic")).alias("counts"))
    return tensors.mapInPandas(_contracted, _RESULT)
