"""Token ids and counts must equal those of the tokenizer libraries."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
import tokenizers

from gradeledger.llm import byte_bpe, chunks, token_counts

#: Made-up fragments around spaces, marks, numbers and special tokens.
FRAGMENTS = ["a", "b", "the", " ", "  ", "\n", "'s", "'", "é", "ß", "1", "²", "½", "\t", " ", "　", "\x1c", "\x85",
             "<|endoftext|>", "<|", "日本", "😀", "́", "aaaa", "!!", "​", "\r\n", "▁", "<s>", "\x00"]


def odd_texts() -> list[str]:
    pick = random.Random(5)
    return ["", "a" * 3000, "ha " * 2000, " ", "x ", *("".join(pick.choices(FRAGMENTS, k=pick.randint(1, 25))) for _ in range(1500))]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "src", 9) for k, text in enumerate(odd_texts())] + [(9000, None, None, None), (1, "a" * 3000, "src", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int").repartition(3)


def test_byte_bpe_equals_library_and_decodes_back(docs):
    path = vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    got = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(got) == docs.count() and set(got[0].asDict()) == {"doc_id", "text", "token_ids", "n_tokens", "decoded"}
    for row in got:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected, repr(row.text)
        assert row.decoded == library.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_decoding_cut_characters_and_unknown_ids():
    with open(vocabulary("byte_bpe_50k.json"), "rb") as file:
        bpe = byte_bpe.ByteBPE(file.read())
    ids, counts = bpe.encode(["😀"])
    assert bpe.decode(ids[:1], counts * 0 + 1) == [b"\xf0\x9f".decode("utf-8", "replace")]
    assert bpe.decode(ids[:0], counts[:0]) == [] and bpe.decode(ids * 0 - 5, counts) == [""]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_counts_equal_library(docs, name):
    path = vocabulary(name)
    if name.endswith(".model"):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    else:
        library = tokenizers.Tokenizer.from_file(path)
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    got = token_counts.count_tokens(docs, path, limit=100).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(got) == docs.count()
    for row in got:
        text = row.text or ""
        assert (row.n_tokens, row.n_bytes) == (count(text), len(text.encode())), repr(text)
        assert row.over_limit == (row.n_tokens > 100)


def test_long_texts_are_cut_between_words(monkeypatch):
    assert list(chunks.pieces("ab cd  ef gh", 3)) == ["ab cd  ef", "gh"]
    with open(vocabulary("byte_bpe_50k.json"), "rb") as file:
        definition = file.read()
    text = "one  two three\n four five " * 50
    whole = byte_bpe.ByteBPE(definition).encode([text])[0].tolist()
    cut = lambda text: list(chunks.pieces(text, 7))
    assert len(cut(text)) > 20
    monkeypatch.setattr(chunks.pieces, "__defaults__", (7,))
    assert byte_bpe.ByteBPE(definition).encode([text])[0].tolist() == whole


def test_numbering_begins_anew_at_the_limit():
    with open(vocabulary("byte_bpe_50k.json"), "rb") as file:
        bpe = byte_bpe.ByteBPE(file.read())
    texts = odd_texts()[5:300]
    expected = [bpe.encode([t])[0].tolist() for t in texts]
    bpe.seen = chunks.ChunkNumbers(" ", limit=10)
    assert [bpe.encode([t])[0].tolist() for t in texts] == expected


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = vocabulary("byte_bpe_50k.json")
    assert byte_bpe.decode(byte_bpe.encode(empty, path), path).count() == 0
    assert token_counts.count_tokens(empty, path).count() == 0
