"""SentencePiece encoding of whole texts and decoding of token ids.

White space becomes a marker inside the vocabulary's pieces.  When no piece holds
a marker after another character, a text falls apart before every marker that
follows one, and its parts, the *marked words*, are segmented independently.
Each distinct marked word is segmented once and kept in a table; a text's ids are
the table's entries joined by position.  The table is bounded: beyond
``KEPT_CHARS`` characters it starts afresh.

Null texts count as empty.  The ids are those of the whole text encoded in one
go, without a begin id and, if asked for, with an end id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streakwise.llm.text import Numbering, column, groups, ranges, with_results

MARKER = "▁"
MARKED_WORDS = re.compile(f"[ {MARKER}]*[^ {MARKER}]+|[ {MARKER}]+").findall
#: Characters of distinct marked words kept between batches.
KEPT_CHARS = 1 << 22


class PieceTable:
    """Encoder and decoder for one model file, with the table of marked words."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError(f"pieces of {path} cross white space, so its words depend on each other")
        if self.model.encode("  a") != self.model.encode(f"{MARKER} a") or len(self.model.decode(self.model.encode("  a"))) != 3:
            raise ValueError(f"{path} drops white space, which marked words would keep")
        self.marker = self.model.piece_to_id(MARKER)
        self.decimals = [str(i) for i in range(self.model.get_piece_size())]
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.chars = Numbering(), 0
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _segment_new(self) -> None:
        """Add the marked words that were asked for but aren't in the table yet."""
        new, self.numbers.new = self.numbers.new, []
        if not new:
            return
        # The model puts a marker before every text but an empty one: each word's own first marker.
        found = [ids or [self.marker] for ids in self.model.encode([word[1:] for word in new], num_threads=1)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, np.cumsum(sizes) - sizes + len(self.ids)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, *(np.array(x, np.int32) for x in found)])
        self.chars += sum(map(len, new))

    def encode(self, texts: list[str | None], end: bool = False) -> list[np.ndarray]:
        """Token ids of each text, with the end id after them if ``end``."""
        if self.chars > KEPT_CHARS:
            self._forget()
        words = [list(map(self.numbers.__getitem__, MARKED_WORDS(" " + t))) if t else [] for t in texts]
        self._segment_new()
        last = np.array([self.model.eos_id()] if end else [], np.int32)
        out = []
        for numbers in words:
            at = np.array(numbers, np.int64)
            out.append(np.concatenate([self.ids[ranges(self.starts[at], self.sizes[at])], last]))
        return out

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(np.asarray(ids).tolist())


@lru_cache(maxsize=2)
def load(path: str) -> PieceTable:
    """The table of a model file, kept for later batches of the same worker."""
    return PieceTable(path)


def encode_texts(df: DataFrame, model: str, text_col: str = "text", end: bool = False) -> DataFrame:
    """Append ``token_ids`` (array of int) of every whole text; a null text counts as empty."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = load(model)
        for batch in batches:
            texts = batch.tolist()
            for a, b in groups(texts):  # ids leave group by group, so a batch's are never all held
                yield pd.Series(table.encode(texts[a:b], end), dtype=object)

    return with_results(df, F.struct(encode(column(text_col)).alias("token_ids")), ["token_ids"])


def decode_ids(df: DataFrame, model: str, ids_col: str = "token_ids") -> DataFrame:
    """Append ``decoded``, the text of each array of token ids; null and empty arrays give empty text."""

    @F.pandas_udf("struct<decoded: string>")
    def decode(ids: pd.Series) -> pd.DataFrame:
        table = load(model)
        return pd.DataFrame({"decoded": ["" if x is None else table.decode(x) for x in ids]})

    return with_results(df, decode(column(ids_col)), ["decoded"])


def round_trip_digests(df: DataFrame, model: str, text_col: str = "text", end: bool = True) -> DataFrame:
    """Append ``n_tokens`` and the SHA-256 of each text's ids and of its decoded text.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256``
    the decoded text in UTF-8.  Only the digests leave the Python workers.
    """
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        texts, table, rows = texts.tolist(), load(model), []
        for a, b in groups(texts):
            for ids in table.encode(texts[a:b], end):
                listed = " ".join(map(table.decimals.__getitem__, ids.tolist()))
                parts = (listed, table.decode(ids))
                rows.append((len(ids), *(hashlib.sha256(p.encode("utf-8")).hexdigest() for p in parts)))
        return pd.DataFrame(rows, columns=names)

    return with_results(df, digests(column(text_col)), names)
