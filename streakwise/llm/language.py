"""Language identification of whole texts, including texts that mix languages.

Every word gets a score for each learned language from its hashed letter
n-grams.  The script of its letters narrows the candidates: a language is
considered only for scripts in which it was seen.  Viterbi's algorithm then
labels the words of a text, with a penalty for each switch of language, so
single odd words don't break a span.  A text's language is the one that labels
most of its letters; its score is that language's share, weighed by how
clearly its words favour it.

Learning counts the n-grams of all labelled texts in parallel; only the table
of counts, whose size is fixed by ``GRAM_BITS`` and the number of languages,
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.llm.text import Words, characters, column, groups, mix, with_results

GRAM_BITS = 15
GRAM_LETTERS = 3
#: Texts are labelled in groups of about this many characters: a step labels one word of each.
GROUP_CHARS = 1 << 20
#: Log-odds that a switch of language must win over its words.
SWITCH_PENALTY = 12.0
#: First characters of the script ranges; a script is the range its letter falls in.
SCRIPT_STARTS = (
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0A00, 0x0B80, 0x0C00,
    0x0E00, 0x0F00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x1F00, 0x3040, 0x3100, 0x3400, 0xAC00, 0xD7B0,
)
UNDETERMINED = "und"


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of all words, one starting at each letter, and where each word's begin.

    A gram that reaches past the word's end is cut there, so endings have grams of their own.
    """
    lengths = words.ends - words.starts
    heads = np.cumsum(lengths) - lengths
    at = np.repeat(words.starts - heads, lengths) + np.arange(int(lengths.sum()))
    left = np.repeat(words.ends, lengths) - at
    value = words.codes[at].astype(np.uint64) + np.uint64(1)
    for i in range(1, GRAM_LETTERS):
        following = words.codes[np.minimum(at + i, len(words.codes) - 1)].astype(np.uint64) + np.uint64(1)
        value = (value << np.uint64(21)) + np.where(left > i, following, np.uint64(0))
    first = np.zeros(len(at), np.uint64)
    first[heads] = np.uint64(0x9E3779B97F4A7C15)
    return (mix(value + first) >> np.uint64(64 - GRAM_BITS)).astype(np.int32), heads


def _letters_only(texts: list[str | None]) -> Words:
    """The words that hold a letter."""
    words = Words(texts)
    letters = np.concatenate([[0], np.cumsum(characters("L")[words.codes])])
    words.keep(letters[words.ends] > letters[words.starts])
    return words


def _scripts(words: Words) -> np.ndarray:
    return np.searchsorted(SCRIPT_STARTS, words.codes[words.starts], "right") - 1


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the log-probability of each gram in each, and the scripts each is written in."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def learn(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_script_share: float = 0.01
) -> LanguageModel:
    """Count the grams and scripts of all texts whose language is given."""
    marked = docs.select(column(lang_col).cast("string").alias("lang"), column(text_col).alias("text"))
    cells = (1 << GRAM_BITS) + len(SCRIPT_STARTS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                total = totals.setdefault(lang, np.zeros(cells, np.int64))
                for a, b in groups(texts, GROUP_CHARS):
                    words = _letters_only(texts[a:b])
                    total += np.bincount(_grams(words)[0], minlength=cells)
                    total += np.bincount(_scripts(words) + (1 << GRAM_BITS), minlength=cells)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "cell": seen, "n": total[seen]})

    counted = marked.dropna().mapInPandas(count, "lang string, cell int, n long")
    rows = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros((cells, len(languages)))
    table[rows["cell"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, scripts = table[: 1 << GRAM_BITS] + 0.5, table[1 << GRAM_BITS :]
    used = scripts >= min_script_share * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), used)


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log-probability of each word in each language, far below any other where the script rules it out."""
    grams, heads = _grams(words)
    scores = np.add.reduceat(model.grams[grams], heads, axis=0) if len(heads) else model.grams[:0]
    allowed = model.scripts[_scripts(words)]
    allowed |= ~allowed.any(axis=1, keepdims=True)  # an unseen script leaves every language open
    return np.where(allowed, scores, scores.min(initial=0) - 1e3)


def label_words(scores: np.ndarray, offsets: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi's best language number of every word; all texts advance together, one word a step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    labels = np.zeros(len(scores), np.int64)
    if not len(scores):
        return labels
    steps = int(lengths[0])
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, steps + 1))
    jumped = np.zeros(scores.shape, bool)  # the best way to this word's language came from the best one before
    best_before = np.zeros(len(scores), np.int64)
    total = np.zeros((len(lengths), scores.shape[1]))
    for step, count in enumerate(active):
        at, held = starts[:count] + step, total[:count]
        if step:
            top = held.argmax(axis=1)
            switch = held[np.arange(count), top][:, None] - penalty
            jumped[at], best_before[at] = held < switch, top
            held = np.maximum(held, switch)
        total[:count] = held + scores[at]
    last = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        count = active[step]
        at, now = starts[:count] + step, last[:count]
        labels[at] = now
        last[:count] = np.where(jumped[at, now], best_before[at], now)
    return labels


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    words = _letters_only(texts)
    count, kinds = len(texts), len(model.languages)
    if not kinds:
        return [UNDETERMINED] * count, np.zeros(count)
    scores = word_scores(words, model)
    labels, owner = label_words(scores, words.offsets), words.text_of_word()
    letters = (words.ends - words.starts).astype(float)
    share = np.bincount(owner * kinds + labels, letters, count * kinds).reshape(count, kinds)
    clear = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    clear = clear[np.arange(len(labels)), labels] / np.maximum(clear.sum(axis=1), 1e-30)
    backed = np.bincount(owner * kinds + labels, letters * clear, count * kinds).reshape(count, kinds)
    top = share.argmax(axis=1)
    total = share.sum(axis=1)
    score = backed[np.arange(count), top] / np.maximum(total, 1)
    names = [model.languages[k] if t else UNDETERMINED for k, t in zip(top, total, strict=True)]
    return names, np.clip(score, 0, 1)


def language_spans(text: str | None, model: LanguageModel) -> list[tuple[int, int, str]]:
    """(first word, end word, language) of each stretch of one text in one language."""
    words = _letters_only([text])
    if not len(words.starts) or not model.languages:
        return []
    labels = label_words(word_scores(words, model), words.offsets)
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [(a, b, model.languages[labels[a]]) for a, b in zip(cuts, cuts[1:], strict=False)]


def predict_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score``; texts that are null or have no letter are ``und`` with score 0."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts, names, scores = texts.tolist(), [], []
        for a, b in groups(texts, GROUP_CHARS):
            name, score = identify(texts[a:b], sent.value)
            names += name
            scores += score.tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return with_results(df, predict(column(text_col)), ["lang_pred", "score"])
