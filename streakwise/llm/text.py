"""Shared text helpers: hashed words in flat numpy arrays, and result columns.

A *word* is a run of letters, marks and digits, compared in lower case.  Words
are hashed from prefix sums over the characters, so a batch of texts costs a
few array passes and no Python object per word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are worked on in groups of about this many characters, which bounds the arrays.
GROUP_CHARS = 1 << 18
#: Characters hashed in one pass over a text.
SPAN_CHARS = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def characters(kinds: str) -> np.ndarray:
    """For every code point, whether its general category starts with one of ``kinds``."""
    return np.array([unicodedata.category(chr(c))[0] in kinds for c in range(sys.maxunicode + 1)], bool)


@lru_cache(maxsize=1)
def _character_values() -> np.ndarray:
    return mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


class Words:
    """The words of several texts.

    ``codes`` holds the lower-cased characters of all texts, ``starts`` and
    ``ends`` delimit the words in it, and the words of text ``i`` are those
    numbered ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[str | None]):
        lowered = [(t or "").lower() for t in texts]
        joined = "\n".join(lowered) + "\n"
        self.codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = characters("LMN")[self.codes]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        lengths = np.fromiter((len(t) + 1 for t in lowered), np.int64, len(lowered))
        text_starts = np.concatenate([[0], np.cumsum(lengths)])
        self.offsets = np.searchsorted(self.starts, text_starts)

    def keep(self, wanted: np.ndarray) -> None:
        """Drop the words that are not ``wanted``."""
        before = np.concatenate([[0], np.cumsum(wanted)])
        self.starts, self.ends, self.offsets = self.starts[wanted], self.ends[wanted], before[self.offsets]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``letters`` characters."""
        ends = self.ends if letters is None else np.minimum(self.ends, self.starts + letters)
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            last = int(np.searchsorted(self.ends, self.starts[first] + SPAN_CHARS, "right"))
            last = max(last, first + 1)
            low, high = int(self.starts[first]), int(self.ends[last - 1])
            up, down = _powers(max(SPAN_CHARS, 1 << (high - low).bit_length()))
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(_character_values()[self.codes[low:high]] * up[: high - low], out=sums[1:])
            begin, end = self.starts[first:last] - low, ends[first:last] - low
            out[first:last] = (sums[end] - sums[begin]) * down[begin]
            first = last
        return mix(out)


class Numbering(dict):
    """Numbers strings in the order they are first asked for and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, text: str) -> int:
        self[text] = number = len(self)
        self.new.append(text)
        return number


def groups(texts: Sequence[str | None], most: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``most`` characters; a longer text stands alone."""
    first = held = 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > most:
            yield first, i
            first, held = i, 0
        held += size + 1
    if first < len(texts):
        yield first, len(texts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + lengths[i] - 1`` of every range, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def column(name: str) -> Column:
    """A column by its literal name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_results(df: DataFrame, result: Column, names: Sequence[str]) -> DataFrame:
    """Append the fields ``names`` of struct ``result``; input columns of those names are replaced."""
    taken = {n.lower() for n in names}
    kept = [column(c) for c in df.columns if c.lower() not in taken]
    packed = df.select(*kept, result.alias("__result"))
    return packed.select(*kept, *(F.col("__result")[n].alias(n) for n in names))
