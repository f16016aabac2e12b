"""Benchmark items that leak into training texts, found by BM25 with block-max WAND and verified.

The test items form an inverted index; every passage of every text is a query
against it.  A passage is a window of words that moves by half its width, wide
enough to hold any item whole.  Scores are BM25 divided by the score of an
item's own text, so one threshold fits short and long items.

WAND's bounds are applied to many passages at once.  The items are dealt into
blocks, and each term keeps its highest weight in every block.  The sum of these
maxima over a passage's terms bounds the score of all items of a block; only
blocks whose bound reaches the threshold are scored through their posting lists.  The bound is
never below a score, so every item above the threshold is found.

An item counts as leaked if one passage holds both its question (0.8 of its
runs of five words) and its answer (half of its words).  Without an answer column
the item's last sentence is its answer.  Items of fewer than five words must be held whole, word for word: in
languages written without spaces a whole question is often one word.  Those that are also short in
characters match by chance and are left out.
Null and empty texts hold no items.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.text import Words, column, groups, ranges, with_results

THRESHOLD = 0.6
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.8, 0.5
RUN_WORDS = 5
#: Least UTF-8 bytes of letters and digits in items of fewer words: 24 Latin letters, or 8 Chinese or Thai ones.
SHORT_BYTES = 24
#: Characters of items in one broadcast index; more items are searched index by index.
INDEX_CHARS = 8_000_000
BLOCKS = 64
#: BM25's saturation of repeated terms and weight of an item's length.
K1, B = 1.2, 0.75
LAST_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S[^.!?]*[.!?]?\s*$)")


@dataclass(frozen=True)
class ItemIndex:
    """Posting lists by term, each term's highest weight per block of items, and the items' words."""

    ids: list[int]
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_of: np.ndarray
    highest: np.ndarray  # (term, block)
    half: int
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def build_index(ids: list[int], questions: list[str | None], answers: list[str | None]) -> ItemIndex:
    """Index items whose answer may be null, in which case the question's last sentence is taken for it."""
    split = []
    for question, answer in zip(questions, answers, strict=True):
        parts = [question or "", answer] if answer is not None else LAST_SENTENCE.split(question or "", maxsplit=1)
        split.append((parts[0], parts[1] if len(parts) > 1 else ""))
    asked, given = (_word_lists([s[i] for s in split]) for i in (0, 1))
    kept = []
    for i, parts in enumerate(split):
        if len(asked[i]) + len(given[i]) < RUN_WORDS:
            if len("".join(c for p in parts for c in p if c.isalnum()).encode()) < SHORT_BYTES:
                continue
            if answers[i] is None:
                asked[i], given[i] = np.concatenate([asked[i], given[i]]), given[i][:0]
        kept.append(i)
    asked, given = [asked[i] for i in kept], [given[i] for i in kept]
    lengths = np.array([len(a) + len(g) for a, g in zip(asked, given, strict=True)], float)
    owner = np.repeat(np.arange(len(kept)), lengths.astype(int))
    words = np.concatenate([x for a, g in zip(asked, given, strict=True) for x in (a, g)] or [np.zeros(0, np.uint64)])
    terms, number = np.unique(words, return_inverse=True)
    postings, times = np.unique(number * max(len(kept), 1) + owner, return_counts=True)
    term, item = np.divmod(postings, max(len(kept), 1))
    held_by = np.bincount(term, minlength=len(terms))
    rarity = np.log1p((len(kept) - held_by + 0.5) / (held_by + 0.5))
    norm = K1 * (1 - B + B * lengths / max(lengths.mean() if len(kept) else 1, 1))
    weight = rarity[term] * times * (K1 + 1) / (times + norm[item])
    weight /= np.bincount(item, weight, len(kept))[item]
    block_of = np.arange(len(kept)) * min(BLOCKS, len(kept)) // max(len(kept), 1)
    highest = np.zeros((len(terms), min(BLOCKS, len(kept)) or 1), np.float32)
    np.maximum.at(highest, (term, block_of[item]), np.nextafter(weight.astype(np.float32), np.float32(2)))
    return ItemIndex(
        [ids[i] for i in kept], terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, weight, block_of,
        highest, int(max(64, lengths.max(initial=0))), asked, given,
    )


def _word_lists(texts: list[str | None]) -> list[np.ndarray]:
    words = Words(texts)
    return np.split(words.hashes(), words.offsets[1:-1])


def _held(part: np.ndarray, passage: np.ndarray, run: int) -> float:
    """Share of the part's distinct word runs that the passage has, too."""
    run = min(run, len(part))
    if not run:
        return 1.0
    own, there = ({tuple(w[i : i + run]) for i in range(len(w) - run + 1)} for w in (part.tolist(), passage.tolist()))
    return len(own & there) / len(own)


def leaked_items(texts: list[str | None], index: ItemIndex, threshold: float = THRESHOLD) -> list[list[int]]:
    """Ids of the items that each text holds, ascending."""
    found: list[set[int]] = [set() for _ in texts]
    words = Words(texts)
    hashes = words.hashes()
    if not len(hashes) or not len(index.terms):
        return [[] for _ in texts]
    owner = words.text_of_word()
    # the words of a text fall into halves; a passage is two neighbouring halves
    halves = -(-np.diff(words.offsets) // index.half)
    first_half = np.cumsum(halves) - halves
    half = first_half[owner] + (np.arange(len(owner)) - words.offsets[:-1][owner]) // index.half
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[term] == hashes
    keys = np.unique(half[known] * len(index.terms) + term[known])
    half_of, term = np.divmod(keys, len(index.terms))
    bounds = np.zeros((int(halves.sum()) + 1, index.highest.shape[1]))
    if len(keys):
        heads = np.flatnonzero(np.diff(half_of, prepend=-1))
        bounds[half_of[heads]] = np.add.reduceat(index.highest[term], heads, axis=0)
    text_of_half = np.repeat(np.arange(len(texts)), halves)
    follows = np.append(text_of_half[1:] == text_of_half[:-1], False)
    reach = bounds[:-1] + bounds[1:] * follows[:, None]
    cuts = np.searchsorted(half_of, np.arange(len(bounds) + 1))
    for at in np.flatnonzero((reach >= threshold).any(axis=1)):
        own = np.unique(term[cuts[at] : cuts[at + 1 + follows[at]]])
        if (index.highest[own].sum(axis=0) < threshold).all():  # terms in both halves count once
            continue
        posted = ranges(index.starts[own], index.starts[own + 1] - index.starts[own])
        posted = posted[(reach[at] >= threshold)[index.block_of[index.items[posted]]]]
        scores = np.bincount(index.items[posted], index.weights[posted], len(index.ids))
        text = text_of_half[at]
        begin = words.offsets[text] + (at - first_half[text]) * index.half
        passage = hashes[begin : min(begin + 2 * index.half, words.offsets[text + 1])]
        for item in np.flatnonzero(scores >= threshold):
            question, answer = index.questions[item], index.answers[item]
            run = 1 if len(question) + len(answer) >= RUN_WORDS else RUN_WORDS
            if _held(question, passage, RUN_WORDS) >= QUESTION_OVERLAP and _held(answer, passage, run) >= ANSWER_OVERLAP:
                found[text].add(index.ids[item])
    return [sorted(f) for f in found]


def item_indexes(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text", answer_col: str | None = None,
    index_chars: int = INDEX_CHARS,
) -> list[ItemIndex]:
    """The items as one index, or as several of about ``index_chars`` characters each."""
    answer = column(answer_col) if answer_col else F.lit(None)
    rows = items.select(
        column(id_col).alias("id"), column(text_col).alias("question"), answer.cast("string").alias("answer")
    ).where("question IS NOT NULL AND id IS NOT NULL")
    chars = rows.agg(F.sum(F.length("question") + F.coalesce(F.length("answer"), F.lit(0)))).first()[0] or 0
    parts = int(chars // index_chars) + 1
    part = F.pmod(F.xxhash64("id", "question"), F.lit(parts))
    collected = (rows.where(part == i).orderBy("id", "question").toPandas() for i in range(parts))
    return [build_index(*(p[c].tolist() for c in ("id", "question", "answer"))) for p in collected]


def leaked(spark: SparkSession, indexes: list[ItemIndex], text: Column) -> Column:
    """Ids of the items that a text column holds, ascending."""

    def search(index: ItemIndex) -> Column:
        sent = spark.sparkContext.broadcast(index)

        @F.pandas_udf("array<long>")
        def find(texts: pd.Series) -> pd.Series:
            texts = texts.tolist()
            return pd.Series([f for a, b in groups(texts) for f in leaked_items(texts[a:b], sent.value)], dtype=object)

        return find(text)

    return F.array_sort(F.array_distinct(F.concat(*map(search, indexes))))


def contamination(df: DataFrame, indexes: list[ItemIndex], text_col: str = "text") -> DataFrame:
    """Append ``leaked_items`` (ids of the items that the text holds) and ``contaminated``."""
    items = leaked(df.sparkSession, indexes, column(text_col))
    found = with_results(df, F.struct(items.alias("leaked_items")), ["leaked_items"])
    both = F.struct("leaked_items", (F.size("leaked_items") > 0).alias("contaminated"))
    return with_results(found, both, ["leaked_items", "contaminated"])
