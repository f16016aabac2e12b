"""BPE encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from streakwise.llm import bpe, token_counts

PIECES = [
    "the ", "Und", " ", "\n", "  \n", "don't", "<|endoftext|>", "x" * 40, "é", "ß", "漢字", "12 ", "\t", "\x85",
    "\xa0 ", "\x1c", "!!", "haha", "ΣΑΣ", "İ",
]


def made_up_texts(count: int, seed: int) -> list[str]:
    """Random joins of awkward pieces, made up for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 80))) for _ in range(count)]


@pytest.fixture(scope="module")
def word_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def byte_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_and_decoding_equal_the_library(word_path):
    library, own = Tokenizer.from_file(word_path), bpe.load(word_path)
    texts = made_up_texts(1500, 1) + ["a" * n for n in range(40)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_long_words_equal_the_library(word_path, monkeypatch):
    library, own = Tokenizer.from_file(word_path), bpe.WordBpe(word_path)
    rng = random.Random(3)
    long = ["".join(rng.choices("abcdeéß漢", k=k)) for k in (60, 61, 900, 60_000)] + ["a" * 5001]
    with monkeypatch.context() as m:
        m.setattr(bpe, "LONG_WORD", 50)
        for text in [" x ".join(long), "b " + long[0], *made_up_texts(200, 4)]:
            assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_columns_nulls_and_clashing_names(spark, word_path):
    rows = [(1, "the cat", 7), (1, "the cat", 7), (2, None, 8), (3, "", 9)]
    df = spark.createDataFrame(rows, "`doc.id` long, text string, Token_IDs int")
    out = bpe.decode_ids(bpe.encode_texts(df, word_path), word_path)
    assert out.columns == ["doc.id", "text", "token_ids", "decoded"]
    assert [r.decoded for r in out.collect()] == ["the</w> cat</w>"] * 2 + ["", ""]
    digests = bpe.round_trip_digests(df, word_path).collect()
    assert digests[2].n_tokens == 0
    assert digests[3].ids_sha256 == digests[3].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert bpe.encode_texts(df.limit(0), word_path).count() == 0


def test_chunked_counts_equal_whole_texts(byte_path):
    counter = token_counts.load(byte_path)
    texts = made_up_texts(1500, 2) + ["ab" * 500, " " * 300]
    whole = [len(counter.tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert counter.count(texts) == whole
    sizes = np.random.default_rng(3).choice([20, 40, 64], len(texts))
    assert [token_counts.count_tokens(counter.tokenizer, t, int(s), 8) for t, s in zip(texts, sizes, strict=True)] == whole


def test_count_columns(spark, byte_path):
    long_text = "one two é " * 9000
    df = spark.createDataFrame([(1, None), (2, ""), (3, "hello"), (4, long_text)], "doc_id long, text string")
    rows = {r.doc_id: r for r in token_counts.token_counts(df, byte_path).collect()}
    assert [(rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) for i in (1, 2, 3)] == [(0, 0, False)] * 2 + [(5, 1, False)]
    assert rows[4].n_bytes == len(long_text.encode())
    assert rows[4].n_tokens == len(token_counts.load(byte_path).tokenizer.encode(long_text, add_special_tokens=False))
