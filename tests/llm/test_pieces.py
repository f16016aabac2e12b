"""SentencePiece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from streakwise.llm import pieces

PARTS = [
    " ", "  ", "▁", "a", "the ", "\n", "\t", " x", "é", "漢字", "𝕏", "\x00", "\xa0", "　", "</s>", "<s>", "<0x41>",
    "ab" * 30, "ﬁ", "é", "​", "12",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_whole_text(path, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_CHARS", 500)  # the table starts afresh many times
    table, rng = pieces.PieceTable(path), random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(3000)] + ["", " ", "ab" * 50_000]
    for first in range(0, len(texts), 100):
        some = texts[first : first + 100]
        assert [ids.tolist() for ids in table.encode(some, end=True)] == table.model.encode(some, add_eos=True)


def test_columns_nulls_and_clashing_names(spark, path):
    rows = [(1, "the cat", 7), (1, "the cat", 7), (2, None, 8), (3, "", 9)]
    df = spark.createDataFrame(rows, "`doc.id` long, text string, Token_IDs int")
    out = pieces.decode_ids(pieces.encode_texts(df, path), path)
    assert out.columns == ["doc.id", "text", "token_ids", "decoded"]
    assert [r.decoded for r in out.collect()] == ["the cat"] * 2 + ["", ""]
    digests = pieces.round_trip_digests(df, path).collect()
    end = str(pieces.load(path).model.eos_id())
    assert digests[2].n_tokens == digests[3].n_tokens == 1
    assert digests[2].ids_sha256 == hashlib.sha256(end.encode()).hexdigest()
    assert pieces.encode_texts(df.limit(0), path).count() == 0
