"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

A document longer than ``chunk_chars`` is cut into chunks that overlap.  Each
chunk is encoded with offsets, and neighbours are spliced where both have a
token boundary that no context can move: before a blank that follows another
character.  The byte-level split pattern always starts a new piece
there, so the tokens on either side do not depend on where a chunk was cut.
If an overlap holds no such place (one very long word, say), it is widened
until one appears or the document ends.  Counts therefore equal those of the
text encoded in one go, while memory stays bounded for ordinary text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streakwise.llm.text import Numbering, column, groups, with_results

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
#: Distinct pieces whose counts are kept between batches.
CACHED_PIECES = 600_000
#: Splits a text before every blank that follows another character.
PIECES = re.compile(r"\s*\S+(?:[^\S \t\n\r]\s*\S*)*|\s+").findall
STABLE = re.compile(r"(?<=\S)[ \t\n\r]")
#: Characters at a chunk's end whose tokens may still change with what follows.
UNSETTLED = 2


class Counter:
    """Counts tokens of ordinary texts from the pieces between their stable places.

    Each distinct piece is encoded once; the counts are kept for later batches
    until there are ``CACHED_PIECES`` of them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.numbers, self.sizes = Numbering(), np.zeros(0, np.int64)

    def count(self, texts: list[str]) -> list[int]:
        if len(self.numbers) > CACHED_PIECES:
            self.numbers, self.sizes = Numbering(), np.zeros(0, np.int64)
        pieces = [list(map(self.numbers.__getitem__, PIECES(t))) for t in texts]
        encoded = self.tokenizer.encode_batch_fast(self.numbers.new, add_special_tokens=False)
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, encoded), np.int64, len(encoded))])
        self.numbers.new = []
        return [int(self.sizes[p].sum()) if p else 0 for p in pieces]


@lru_cache(maxsize=2)
def load(path: str) -> Counter:
    """The counter of a vocabulary file, kept for later batches of the same worker."""
    return Counter(path)


def _starts(tokenizer: Tokenizer, chunk: str) -> np.ndarray:
    """Where each token of a chunk starts, in characters."""
    offsets = tokenizer.encode(chunk, add_special_tokens=False).offsets
    return np.fromiter((a for a, _ in offsets), np.int64, len(offsets))


def _stable_places(text: str, begin: int, end: int) -> np.ndarray:
    """Places in ``text[begin:end]`` with a blank after another character."""
    return np.array([m.start() for m in STABLE.finditer(text, begin, end)], np.int64)


def count_tokens(tokenizer: Tokenizer, text: str, chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, spliced from overlapping chunks."""
    total = begin = 0
    end = min(len(text), chunk_chars)
    starts = _starts(tokenizer, text[:end])
    while end < len(text):
        width = min(overlap, end - begin - 1)
        next_begin = end - width
        next_end = min(len(text), next_begin + max(chunk_chars, 2 * width))
        following = _starts(tokenizer, text[next_begin:next_end]) + next_begin
        places = _stable_places(text, next_begin + 1, max(next_begin + 1, end - UNSETTLED))
        shared = places[np.isin(places, starts + begin) & np.isin(places, following)]
        if len(shared):
            splice = int(shared[-1])
            total += int(np.searchsorted(starts + begin, splice))
            begin, end = splice, next_end
            starts = following[np.searchsorted(following, splice) :] - splice
        else:  # encode this chunk again with more of what follows, and look in a wider overlap
            end = min(len(text), end + max(chunk_chars, end - begin))
            overlap *= 2
            starts = _starts(tokenizer, text[begin:end])
    return total + len(starts)


def token_counts(
    df: DataFrame, vocabulary: str, text_col: str = "text", limit: int = 512, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Append ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text; null counts as empty."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter, texts, out = load(vocabulary), texts.tolist(), []
        for a, b in groups(texts):
            part = [t or "" for t in texts[a:b]]
            counts = iter(counter.count([t for t in part if len(t) <= chunk_chars]))
            for t in part:
                long = len(t) > chunk_chars
                out.append(count_tokens(counter.tokenizer, t, chunk_chars) if long else next(counts))
        return pd.Series(out, dtype="int64")

    text = column(text_col)
    counted = with_results(df, F.struct(count(text).alias("n_tokens")), ["n_tokens"])
    counted = with_results(
        counted,
        F.struct(
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            F.col("n_tokens"),
            (F.col("n_tokens") > limit).alias("over_limit"),
        ),
        ["n_bytes", "n_tokens", "over_limit"],
    )
    return counted
