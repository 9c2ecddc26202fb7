"""Count the tokens of whole texts without shipping the tokens themselves.

Texts go to the tokenizer library in batches of equal size in bytes.  Where the
vocabulary proves that no piece spans a space, texts are cut at spaces and each
distinct chunk is encoded once; one very long text is then cut too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.llm import chunks

_SPACE = "▁"


def sentence_piece_counter(model: bytes) -> Callable[[list[str]], np.ndarray]:
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = spec.normalizer_spec
    cuts = (rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
            and not rules.precompiled_charsmap and not spec.trainer_spec.treat_whitespace_as_suffix
            and spec.trainer_spec.model_type == spec.trainer_spec.BPE
            and not any(_SPACE in piece.piece.lstrip(_SPACE) for piece in spec.pieces))

    def encoded(texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, library.encode(texts, num_threads=1)), np.int64, len(texts))

    # The library puts a space before each text, which stands for the one at the cut.
    seen, lengths = chunks.ChunkNumbers(""), np.empty(0, np.int64)

    def count(texts: list[str]) -> np.ndarray:
        nonlocal lengths
        if not cuts:
            return encoded(texts)
        known, new, numbers, edges = seen.number(texts)
        lengths = np.append(lengths[:known], encoded(new))
        return np.diff(np.append(0, np.cumsum(lengths[numbers]))[edges])

    return count


def hub_counter(model: bytes) -> Callable[[list[str]], np.ndarray]:
    import tokenizers

    library = tokenizers.Tokenizer.from_str(model.decode())
    library.no_truncation()
    library.no_padding()
    return lambda texts: np.array([len(x) for x in library.encode_batch_fast(texts, add_special_tokens=False)], np.int64)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id",
                 limit: int = 4096) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer`` is the path of a ``.model`` (sentencepiece) or ``.json``
    (tokenizers) file; it is read on the driver and sent along.  No begin, end
    or other special tokens are added, nothing is cut off.  A null text counts
    as empty, with 0 tokens; repeated rows stay; other columns are ignored.
    """
    with open(tokenizer, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    load = sentence_piece_counter if tokenizer.endswith(".model") else hub_counter

    @F.arrow_udf("bigint")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load(model.value)
        for batch in batches:
            found = [count(group) for group in chunks.groups(batch)]
            yield pa.array(np.concatenate(found) if found else [], pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    return (docs.select(F.col(id).alias("doc_id"), F.octet_length(whole).cast("bigint").alias("n_bytes"),
                        lengths(whole).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
