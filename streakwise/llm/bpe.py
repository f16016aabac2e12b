"""Byte-pair encoding of whole texts and decoding of token ids.

The words of many texts are encoded together.  Their symbols lie in one flat
array, and each round merges the lowest-ranked pair of every word at once:
pairs are looked up by binary search over the sorted keys of the merge table,
and a segmented minimum picks each word's pair.  The rounds end when no word
has a pair left to merge.  Words seen before are taken from a bounded cache.  A very
long word, such as a text without spaces, would need very many rounds; its pairs wait
in a heap instead, so the time grows about in proportion to its length.

The vocabulary file is the JSON of a word-end BPE tokenizer: NFC and lower
case, white space dropped, words split by its pattern, bytes written as
printable characters, and ``</w>`` on each word's last symbol.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.llm.text import Numbering, column, groups, ranges, with_results

#: Distinct words kept between batches; beyond it the cache starts afresh.
CACHED_WORDS = 200_000
#: Bytes from which on a word's pairs are merged from a heap.
LONG_WORD = 2_000
_NO_PAIR = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int32)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        self.pairs = dict(zip(keys.tolist(), range(len(keys)), strict=True))
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int32)
        self.tokens = [""] * self.size
        for token, number in vocab.items():
            self.tokens[number] = token
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, number in self.special.items():
            self.tokens[number] = token
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(split).findall
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbering()
        self.word_starts, self.word_sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.word_ids = np.zeros(0, np.int32)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one word after another, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_owner = [], []
        while len(symbols):
            pairs = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            found = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.full(len(symbols), _NO_PAIR)
            rank[:-1][found] = self.ranks[at[found]]
            heads = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(heads, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), counts)
            open_words = lowest != _NO_PAIR
            chosen = np.flatnonzero((rank == lowest) & open_words)
            if len(chosen):  # in a run such as "aaa" every second pair overlaps the one before
                fresh = np.diff(chosen, prepend=-2) != 1
                run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
                chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
                symbols[chosen] = self.made[rank[chosen]]
            keep = np.ones(len(symbols), bool)
            keep[chosen + 1] = False
            finished = keep & ~open_words
            done_symbols.append(symbols[finished])
            done_owner.append(owner[finished])
            keep &= open_words
            symbols, owner = symbols[keep], owner[keep]
        if not words:
            return np.zeros(0, np.int32), sizes
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owner, minlength=len(words))

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one word, lowest rank and then leftmost pair first."""
        data = np.frombuffer(word, np.uint8)
        symbols = [*self.inner[data[:-1]].tolist(), int(self.last[data[-1]])]
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                rank = self.pairs.get(symbols[left] * self.size + symbols[after[left]])
                if rank is not None:
                    heapq.heappush(heap, (rank, left))

        for left in range(len(symbols) - 1):
            offer(left)
        while heap:
            rank, left = heapq.heappop(heap)
            right = after[left]
            if symbols[left] < 0 or right < 0 or self.pairs.get(symbols[left] * self.size + symbols[right]) != rank:
                continue  # one of the two was merged with another neighbour
            symbols[left], symbols[right] = int(self.made[rank]), -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return np.array([s for s in symbols if s >= 0], np.int32)

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge``, with the long words merged one by one and put back in their places."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(sizes > LONG_WORD)
        if not len(long):
            return self.merge(words)
        ids, counts = self.merge([w for w in words if len(w) <= LONG_WORD])
        merged = [self.merge_long(words[i]) for i in long]
        shorter = long - np.arange(len(long))  # short words before each long one
        starts = np.concatenate([[0], np.cumsum(counts)])[shorter]
        added = np.fromiter(map(len, merged), np.int64, len(merged))
        return np.insert(ids, np.repeat(starts, added), np.concatenate(merged)), np.insert(counts, shorter, added)

    def _split(self, text: str) -> list[str]:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        if "Σ" in text:  # each character is lowered alone, so a final capital sigma is no exception
            text = text.replace("Σ", "σ")
        return self.find_words(text.lower())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text counts as empty."""
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        plans = []
        for text in texts:
            parts = self.find_special.split(text) if text else []
            numbered = []
            for i, part in enumerate(parts):  # special tokens stand at the odd places
                if i % 2:
                    numbered.append(np.array([-1 - self.special[part]], np.int64))
                elif part:
                    words = self._split(part)
                    numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            plans.append(numbered)
        if self.numbers.new:
            ids, sizes = self.segment([w.encode("utf-8") for w in self.numbers.new])
            starts = np.cumsum(sizes) - sizes + len(self.word_ids)
            self.word_ids = np.concatenate([self.word_ids, ids])
            self.word_starts = np.concatenate([self.word_starts, starts])
            self.word_sizes = np.concatenate([self.word_sizes, sizes])
            self.numbers.new = []
        return [self._ids(numbered) for numbered in plans]

    def _ids(self, numbered: list[np.ndarray]) -> np.ndarray:
        out = []
        for words in numbered:
            if len(words) == 1 and words[0] < 0:
                out.append(-1 - words)
            else:
                out.append(self.word_ids[ranges(self.word_starts[words], self.word_sizes[words])])
        return np.concatenate(out).astype("<u4") if out else np.zeros(0, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` parted by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, np.asarray(ids).tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The encoder of a vocabulary file, kept for later batches of the same worker."""
    return WordBpe(path)


def encode_texts(df: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Append ``token_ids`` (array of int) of every whole text; a null text gives an empty array."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load(vocabulary)
        for batch in batches:
            texts = batch.tolist()
            for a, b in groups(texts):  # ids leave group by group, so a batch's are never all held
                yield pd.Series([x.view(np.int32) for x in bpe.encode(texts[a:b])], dtype=object)

    return with_results(df, F.struct(encode(column(text_col)).alias("token_ids")), ["token_ids"])


def decode_ids(df: DataFrame, vocabulary: str, ids_col: str = "token_ids") -> DataFrame:
    """Append ``decoded``, the text of each array of token ids; null and empty arrays give empty text."""

    @F.pandas_udf("struct<decoded: string>")
    def decode(ids: pd.Series) -> pd.DataFrame:
        bpe = load(vocabulary)
        return pd.DataFrame({"decoded": ["" if x is None else bpe.decode(x) for x in ids]})

    return with_results(df, decode(column(ids_col)), ["decoded"])


def round_trip_digests(df: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Append ``n_tokens`` and the SHA-256 of each text's ids and of its decoded text.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.  Only the digests leave the
    Python workers, so checking a corpus moves no token arrays.
    """
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        texts, bpe, rows = texts.tolist(), load(vocabulary), []
        for a, b in groups(texts):
            for ids in bpe.encode(texts[a:b]):
                decoded = bpe.decode(ids).encode("utf-8")
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=names)

    return with_results(df, digests(column(text_col)), names)
