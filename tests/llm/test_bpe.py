"""Byte-level BPE against the tiktoken library, on texts made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from shelfwatch.llm import bpe

PIECES = ["a", "'", "r", "e", "s", " ", "  ", "\n", "\x1c", "\x85", "1", "é", "€", "😀", "-", "the", "ll", "_", "==", "ñ", "tion"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_joined_halves_equal_the_whole(ranks, library, monkeypatch):
    """Texts are cut every few characters, so that all kinds of cuts occur."""
    monkeypatch.setattr(bpe, "_TEXT", 4)
    monkeypatch.setattr(bpe, "_WORD", 4)
    draw, tokenizer = random.Random(5), bpe.Tokenizer(ranks, remembered=50)
    for _ in range(4000):
        text = "".join(draw.choices(PIECES[: draw.randint(1, len(PIECES))], k=draw.randint(0, 40)))
        assert ids(tokenizer.encode(text)) == library.encode_ordinary(text), text
        assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


@pytest.mark.parametrize("text", ["a" * 70_001, "€" * 20_001, " " * 30_001, "-=" * 20_001, "word  " * 20_000, "acgtta" * 9_000])
def test_long_runs(ranks, library, text):
    tokenizer = bpe.Tokenizer(ranks)
    assert ids(tokenizer.encode(text)) == library.encode_ordinary(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_tables(spark, ranks, library):
    texts = [None, "", "<|endoftext|>", "Ünï  cödé's\n\n", "x" * 3_000, "same", "same"]
    rows = [(i if i else None, text, "clash", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n int").repartition(2)
    encoded = bpe.encode_texts(docs, ranks)
    found = bpe.decode_tokens(encoded, ranks).collect()
    assert encoded.columns == ["doc_id", "ids"] and len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id or 0] or ""
        assert ids(row.ids) == library.encode_ordinary(text)
        assert hashlib.sha256(row.text).digest() == hashlib.sha256(text.encode()).digest()
    assert bpe.decode_tokens(bpe.encode_texts(docs.where("false"), ranks), ranks).count() == 0
