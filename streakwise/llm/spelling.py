"""Spelling variants: words of a corpus that differ by one letter, grouped under the usual form.

Two words are *near* if one inserted, deleted or replaced letter turns one into the
other.  They are found by dynamic programming over the sorted vocabulary.  A row of
the edit matrix, cut to the band of one edit, belongs to a prefix; all words that
share the prefix lie side by side (the longest common prefixes of neighbours say how
far) and share its row.  A range is left as soon as its prefix is more than one edit
away.

To spread the work, the vocabulary is cut into blocks.  One edit leaves the first or
the second half of a word as it is, so near words agree on a half, and a block holds
the words of about one length that agree on all letters but a *gap*.  Blocks of more
than ``BLOCK_WORDS`` words are cut again by halving the gap, down to a gap of one letter.
A pair is counted only in the gap where the words first differ, so exactly once, and
blocks give out counts and best partners instead of pairs.

Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.llm.text import column, ranges
from streakwise.session import shared_folder

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_WORDS = 50_000
#: Words whose partners are looked for in one pass, which bounds the arrays.
PASS_WORDS = 1 << 14
BLOCK_KEY = ["letters", "first", "last", "before", "after"]
FOUND = "word string, n_near long, near_n long, near string"


def words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each word of a text, with the other columns; only A to Z are lower-cased."""
    runs = F.regexp_extract_all(F.translate(column(text_col), CAPITALS, CAPITALS.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    others = [column(c) for c in df.columns if c.lower() not in (text_col.lower(), "word")]
    return df.select(*others, F.explode(runs).alias("word"))


def _halved(entries: DataFrame) -> DataFrame:
    """Every word once for each half of its gap, with the letters before and after that half."""
    middle, behind = F.floor((F.col("first") + F.col("last")) / 2).cast("int"), F.col("letters") - F.col("last")
    ends = F.explode(F.array(F.array("first", middle), F.array(middle, "last"))).alias("gap")
    halves = entries.select("word", "n", "letters", ends)
    halves = halves.select("word", "n", "letters", F.col("gap")[0].alias("first"), F.col("gap")[1].alias("last"))
    return halves.select(
        "*",
        F.substring("word", F.lit(1), F.col("first")).alias("before"),
        F.substring("word", F.length("word") - behind + 1, behind).alias("after"),
    )


def blocks(vocabulary: DataFrame, shortest: int, most: int = BLOCK_WORDS) -> DataFrame:
    """The words by block: near words are both of ``letters`` letters, or one of them has one more."""
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("letters")
    entries = vocabulary.select("word", "n", lengths).where(F.col("letters") >= shortest)
    entries = _halved(entries.select("*", F.lit(0).alias("first"), F.col("letters").alias("last")))
    while True:
        large = entries.groupBy(*BLOCK_KEY).count().where((F.col("count") > most) & (F.col("last") - F.col("first") > 1))
        large = large.drop("count").checkpoint()
        if large.isEmpty():
            return entries
        halves = _halved(entries.join(large, BLOCK_KEY))
        entries = entries.join(large, BLOCK_KEY, "left_anti").select(*halves.columns).unionByName(halves).checkpoint()


def scan(words: list[str], block: np.ndarray, last: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words within the same block, as places in the list, each in both directions.

    ``words`` are sorted within their ``block`` and have ``letters`` letters or one more;
    pairs of two longer words belong to other blocks.  ``last`` is where a word's gap ends.
    """
    size = len(words)
    codes = np.frombuffer("".join(w.ljust(letters + 1, "\0") for w in words).encode("utf-32-le"), np.uint32)
    codes = codes.reshape(size, letters + 1)
    # The ranges of words that share a block and their first 0, 1, 2, ... letters.
    fresh = np.diff(block, prepend=-1) != 0
    starts, owner = [np.flatnonzero(fresh)], [np.cumsum(fresh) - 1]
    for depth in range(letters + 1):
        fresh = fresh | (np.diff(codes[:, depth], prepend=0) != 0)
        fresh[0] = True
        starts.append(np.flatnonzero(fresh))
        owner.append(np.cumsum(fresh) - 1)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    queries = np.flatnonzero(codes[:, letters] == 0)
    for begin in range(0, len(queries), PASS_WORDS):
        word = queries[begin : begin + PASS_WORDS]
        node = owner[0][word]
        # Edits between the range's prefix and the word's first depth - 1, depth and depth + 1 letters.
        less, same, more = np.full(len(word), 2, np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        for depth in range(letters + 1):
            low = starts[depth][node]
            high = np.append(starts[depth], size)[node + 1]
            child = owner[depth + 1][low]
            count = owner[depth + 1][high - 1] - child + 1
            at = np.repeat(np.arange(len(word)), count)
            node, word, less, same, more = ranges(child, count), word[at], less[at], same[at], more[at]
            letter = codes[starts[depth + 1][node], depth]

            def replaced(place: int, word=word, letter=letter) -> np.ndarray:
                return codes[word, place] != letter if 0 <= place < letters else np.int8(2)

            less = np.minimum(less + replaced(depth - 1), same + 1)
            next_same = np.minimum(np.minimum(same + replaced(depth), more + 1), less + 1)
            more = np.minimum(np.minimum(more + replaced(depth + 1), next_same + 1), 2)
            same, less = np.minimum(next_same, 2), np.minimum(less, 2)
            if depth == letters:  # the range is a single word, with one letter more unless it has ended
                longer = (letter != 0) & (less == 1)
                partner = starts[-1][node[longer]]
                found += [(word[longer], partner), (partner, word[longer])]
                break
            first_difference_later = (same == 0) & (depth + 1 >= last[word]) & (last[word] < letters)
            near = (np.minimum(np.minimum(less, same), more) < 2) & ~first_difference_later
            node, word, less, same, more = node[near], word[near], less[near], same[near], more[near]
            if depth == letters - 1:
                partner = starts[depth + 1][node]
                equal_length = (same == 1) & (codes[partner, letters] == 0)
                found.append((word[equal_length], partner[equal_length]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _near_counts(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
    """For every word with near ones in its block, their number and the most frequent of them."""
    block = np.zeros(len(rows), np.int64)
    block[starts] = 1
    block = np.cumsum(block)
    for letters in rows["letters"].unique():
        part = np.flatnonzero(rows["letters"].to_numpy() == letters)
        some = rows.iloc[part]
        texts, n = some["word"].to_numpy(), some["n"].to_numpy()
        word, near = scan(texts.tolist(), block[part], some["last"].to_numpy(), int(letters))
        order = np.lexsort((near, -n[near], word))  # within a block, places follow the order of the words
        word, near = word[order], near[order]
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        counts = np.diff(heads, append=len(word))
        best = near[heads]
        yield pd.DataFrame({"word": texts[word[heads]], "n_near": counts, "near_n": n[best], "near": texts[best]})


def _scan_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Work on whole blocks; the last one of a batch waits for the next batch."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = _block_starts(held)
        if len(starts) > 1:
            yield from _near_counts(held.iloc[: starts[-1]], starts[:-1])
            held = held.iloc[starts[-1] :].reset_index(drop=True)
    if held is not None and len(held):
        yield from _near_counts(held, _block_starts(held))


def _block_starts(rows: pd.DataFrame) -> np.ndarray:
    if not len(rows):
        return np.zeros(0, np.int64)
    key = rows[BLOCK_KEY]
    return np.flatnonzero((key != key.shift()).any(axis=1).to_numpy())


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last; every pass doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("via"), F.col("root").alias("next"))
        joined = links.join(onward, F.col("root") == F.col("via"), "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return links
        links = joined.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def variants(
    df: DataFrame, word_col: str = "word", shortest: int = 6, least: int = 5, times: int = 5, most: int = BLOCK_WORDS
) -> DataFrame:
    """The frequent words of a table of word occurrences, each with its usual form.

    Words count from ``shortest`` letters and ``least`` occurrences (``n``) on.  A word's
    ``form`` is the most frequent of its ``n_near`` near words (ties: the first in code-point
    order), if that one occurs at least ``times`` as often; else null.  ``root`` is where the
    forms lead in the end, or the word itself, and ``form_n`` the form's ``n``.  Null words are
    ignored.
    """
    if times < 2 or shortest < 2:
        raise ValueError("a form must be at least twice as frequent as its variant, and words need two letters")
    shared_folder(df.sparkSession)
    counted = df.select(column(word_col).alias("word")).where(F.length("word") >= shortest).groupBy("word").count()
    vocabulary = counted.where(F.col("count") >= least).withColumnRenamed("count", "n").checkpoint()
    placed = blocks(vocabulary, shortest, most)
    placed = placed.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY, "word")
    near = placed.mapInPandas(_scan_blocks, FOUND).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    usual = -F.col("best.rank") >= times * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    rooted = judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
