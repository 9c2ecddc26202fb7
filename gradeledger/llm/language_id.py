"""Language of a text: averaged embeddings of hashed subwords with a linear softmax.

Each run of one to four letters within a word, its borders included, is hashed
to one of a fixed number of embeddings.  A text is the average of its subwords'
embeddings.  Training is stochastic gradient descent over a bounded sample; a part
of the sample that is kept apart calibrates the scores and sets the score below
which an answer should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.llm.chunks import groups

UNDETERMINED = "und"
BUCKETS = 1 << 15

#: Letters in lower case; all other ASCII characters end a word. Bytes beyond ASCII belong to letters.
_LETTERS = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
_RESULT = "struct<language: string, score: double, accepted: boolean>"
#: Bytes of a text that are hashed at once.
_STRETCH = 1 << 20
_TEXTS_AT_ONCE = 64


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _bucket(keys: np.ndarray, length: int) -> np.ndarray:
    keys = keys * np.uint32(2654435761) + np.uint32(length)
    return (keys ^ (keys >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(17)


def shares(text: str) -> np.ndarray:
    """The share of each subword among all of a text; the first place is kept free for runs that are none."""
    total = np.zeros(BUCKETS, np.float32)
    spaced = b" " + b" ".join(text.encode().translate(_LETTERS).split()) + b"    "
    for begin in range(0, len(spaced) - 4, _STRETCH):
        data = np.frombuffer(spaced[begin:begin + _STRETCH + 3], np.uint8)
        space, data = data == 32, data.astype(np.uint32)
        one = data[:-3]
        two = one * np.uint32(257) + data[1:-2]
        three = two * np.uint32(257) + data[2:-1]
        four = three * np.uint32(257) + data[3:]
        found = np.concatenate([_bucket(keys, n) for n, keys in enumerate((one, two, three, four), 1)])
        # A space is the border of a word: it may stand at either end of a run, but not alone or within.
        found[np.concatenate([space[:-3], space[:-3] & space[1:-2], space[1:-2], space[1:-2] | space[2:-1]])] = 0
        total += np.bincount(found, minlength=BUCKETS)
    total[0] = 0
    return total / max(total.sum(), 1)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def chances(self, averages: np.ndarray) -> np.ndarray:
        """The chance of each language, given averaged embeddings."""
        logits = self.sharpness * (averages @ self.output)
        chances = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return chances / chances.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str], width: int = 16,
          steps: int = 13_000, rate: float = 2.0, seed: int = 1) -> Model:
    """Fit embeddings and softmax to texts given as subword numbers and their shares; few texts are gone through more often."""
    chance = np.random.default_rng(seed)
    embeddings = chance.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    model = Model(languages, embeddings, np.zeros((width, len(languages))))
    turns = -(-steps // max(len(examples), 1)) if examples else 0
    for step, k in enumerate(islice((k for _ in range(turns) for k in chance.permutation(len(examples))), steps)):
        at, share = examples[k]
        average = share @ embeddings[at]
        error = -model.chances(average)
        error[labels[k]] += 1
        pace = rate * (1 - step / steps)
        back = model.output @ error
        model.output[:] += pace * np.outer(average, error)
        embeddings[at] += pace * share[:, None] * back
    return model


def calibrate(model: Model, averages: np.ndarray, labels: np.ndarray, least_precision: float) -> Model:
    """Scale the scores to match how often they are right, and find the score from which on ``least_precision`` is reached."""
    if not len(labels):
        return model
    sharper = [Model(model.languages, model.embeddings, model.output, s) for s in np.geomspace(0.05, 20, 60)]
    loss = [-np.log(m.chances(averages)[np.arange(len(labels)), labels] + 1e-12).mean() for m in sharper]
    best = sharper[int(np.argmin(loss))]
    chances = best.chances(averages)
    score, right = chances.max(axis=1), chances.argmax(axis=1) == labels
    order = np.argsort(-score, kind="stable")
    precise = np.flatnonzero(np.cumsum(right[order]) >= least_precision * np.arange(1, len(order) + 1))
    least = score[order[precise[-1]]] if len(precise) else 1.0
    return Model(best.languages, best.embeddings, best.output, best.sharpness, float(least) if len(precise) < len(order) else 0.0)


def _shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = [shares(text) for group in groups(batch) for text in group]
        used = [np.flatnonzero(share) for share in found]
        yield pa.array([{"at": at, "share": share[at]} for at, share in zip(used, found)],
                       pa.struct([("at", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))


def fit(docs: DataFrame, rows: int = 4_000, least_precision: float = 0.99, id: str = "doc_id", text: str = "text",
        language: str = "lang") -> Model:
    """A model of the languages named in ``docs``, fitted on at most ``rows`` different texts.

    The sample takes equally many texts of each language as far as there are
    any, picked by a hash of the text; the id only serves to find them again.
    Texts without id, language or letter are left out.  One in five is kept for
    calibration.
    """
    known = docs.select(F.col(id).alias("id"), F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    known = known.where("language is not null and text rlike '\\\\p{L}'")
    different = known.groupBy("language", F.xxhash64("text").alias("hash")).agg(F.min("id").alias("id")).where("id is not null")
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    picked = different.withColumn("place", place).where(F.col("place") <= rows).orderBy("place", "language").limit(rows)
    measure = F.arrow_udf(_shares, "struct<at: array<int>, share: array<float>>")
    sample = known.join(F.broadcast(picked.select("id", "language", "hash")), ["id", "language"]).where(F.xxhash64("text") == F.col("hash"))
    sample = sample.select("language", "hash", measure("text").alias("found")).select("language", "hash", "found.*").toArrow()
    sample = sample.sort_by([("hash", "ascending"), ("language", "ascending")]).combine_chunks()
    names = sample["language"].to_pylist()
    languages = sorted(set(names)) or [UNDETERMINED]
    labels = np.array([languages.index(name) for name in names], np.int64)
    examples = [(at.values.to_numpy(), share.values.to_numpy()) for at, share in zip(sample["at"], sample["share"])]
    apart = sample["hash"].to_numpy() % 5 == 0
    learned = np.flatnonzero(~apart)
    model = train([examples[k] for k in learned], labels[learned], languages)
    averages = np.array([examples[k][1] @ model.embeddings[examples[k][0]] for k in np.flatnonzero(apart)])
    return calibrate(model, averages, labels[apart], least_precision)


def predict(model: Model, text: Column) -> Column:
    """The likeliest ``language``, its calibrated ``score`` and whether that is ``accepted``.

    A null text or one without a letter is ``und`` with score 0, and never accepted.
    """

    @F.arrow_udf(_RESULT)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            best, scores = [np.empty(0, np.int64)], [np.empty(0)]
            texts = (one for group in groups(batch) for one in group)
            while some := list(islice(texts, _TEXTS_AT_ONCE)):
                chances = model.chances(np.stack([shares(one) for one in some]) @ model.embeddings)
                readable = np.array([has_letter(one) for one in some])
                best.append(np.where(readable, chances.argmax(axis=1), len(model.languages)))
                scores.append(np.where(readable, chances.max(axis=1), 0.0))
            language, score = names[np.concatenate(best)], np.concatenate(scores)
            accepted = (score >= model.least_score) & (language != UNDETERMINED)
            yield pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score), pa.array(accepted, pa.bool_())],
                                             ["language", "score", "accepted"])

    return predicted(text)
