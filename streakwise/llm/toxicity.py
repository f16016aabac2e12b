"""Toxicity scores from a sparse logistic regression fitted by FTRL-proximal.

Features are the presence of hashed words, word pairs and skip-grams (a word
and the next but one), and of word stems (the first letters), through which
inflected forms share a weight.  FTRL-proximal gives every coordinate its own learning
rate and sets weak ones to exactly zero, so the model that goes out to the
executors is a short list of weights.  Scoring looks up every word of every
text; texts are never cut.

A text without words has the score of the bias alone.  With no labelled rows
at all the model is the bias of ``fit_weights`` on nothing, which scores 0.09.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakwise.llm.text import Words, column, groups, mix, with_results

FEATURE_BITS = 22
STEM_LETTERS = 4
#: Labelled rows the model is fitted on at most; the first by a hash of their id are taken.
TRAINING_ROWS = 10_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class SparseModel:
    """The non-zero weights, and the score in log-odds of a text that has none of them."""

    bias: float
    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, feature) arrays for words, stems, pairs and skip-grams; none spans two texts."""
    hashes, owner = words.hashes(), words.text_of_word()
    drop = np.uint64(64 - FEATURE_BITS)
    stems = mix(words.hashes(STEM_LETTERS) + np.uint64(STEM_LETTERS))
    out = [(owner, (h >> drop).astype(np.int32)) for h in (hashes, stems)]
    for gap, salt in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        same = owner[gap:] == owner[:-gap]
        pair = mix(hashes[:-gap] * np.uint64(salt) + hashes[gap:])
        out.append((owner[gap:][same], (pair[same] >> drop).astype(np.int32)))
    return out


def text_features(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct features of each text."""
    owner, feature = map(np.concatenate, zip(*_features(Words(texts)), strict=True))
    keys = np.unique(owner.astype(np.int64) << FEATURE_BITS | feature)
    cuts = np.searchsorted(keys, np.arange(1, len(texts)) << FEATURE_BITS)
    return np.split((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)


def fit_weights(
    texts: list[str | None], labels: list[int], epochs: int = 2, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 5.0, l2: float = 1.0,
) -> SparseModel:
    """One FTRL-proximal pass per epoch over the rows in the given order."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    bias = float(np.log((sum(labels) + 0.1) / (len(labels) - sum(labels) + 1.0)))
    rows = [x for a, b in groups(texts) for x in text_features(texts[a:b])]

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    bias_n = 0.0
    for _ in range(epochs):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            grown = np.sqrt(n[at] + error * error)
            z[at] += error - (grown - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
            bias_n += error * error
            bias -= 0.05 * error / (1 + np.sqrt(bias_n))
    kept = np.flatnonzero(np.abs(z) > l1)
    return SparseModel(bias, kept.astype(np.int32), weights(kept).astype(np.float32))


def score_texts(texts: list[str | None], bias: float, table: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic."""
    totals = np.full(len(texts), bias, np.float64)
    owners, features = [], []
    for owner, feature in _features(Words(texts)):
        used = table[feature] != 0
        owners.append(owner[used])
        features.append(feature[used])
    keys = np.unique(np.concatenate(owners).astype(np.int64) << FEATURE_BITS | np.concatenate(features))
    np.add.at(totals, keys >> FEATURE_BITS, table[keys & ((1 << FEATURE_BITS) - 1)])
    return 1 / (1 + np.exp(-np.clip(totals, -30, 30)))


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> SparseModel:
    """Fit on the labelled documents, or on ``training_rows`` of them chosen by a hash of their id.

    The choice is made on ids alone, so only the chosen texts are moved, and
    they fit one task.  Rows without an id or label are left out.
    """
    order = F.xxhash64("__id", F.lit("training order"))
    marked = labels.select(column(id_col).alias("__id"), column(label_col).cast("int").alias("__label"))
    chosen = marked.dropna().dropDuplicates(["__id"]).orderBy(order).limit(training_rows)
    rows = docs.select(column(id_col).alias("__id"), column(text_col).alias("__text")).join(F.broadcast(chosen), "__id")

    def train(batches):
        frames = list(batches)
        data = pd.concat(frames) if frames else pd.DataFrame({"__order": [], "__text": [], "__label": []})
        data = data.sort_values("__order", kind="stable").drop_duplicates("__order")
        model = fit_weights(data["__text"].tolist(), data["__label"].astype(int).tolist())
        yield pd.DataFrame({
            "bias": [model.bias], "features": [model.features], "weights": [model.weights],
        })

    one = rows.select(order.alias("__order"), "__text", "__label").repartition(1)
    fitted = one.mapInPandas(train, "bias double, features array<int>, weights array<float>").collect()
    if not fitted:
        return fit_weights([], [])
    bias, features, weights = fitted[0]
    return SparseModel(bias, np.array(features, np.int32), np.array(weights, np.float32))


def score(spark: SparkSession, model: SparseModel, text: Column) -> Column:
    """The score (0 to 1) of a text column, read as a whole; a null text counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, bias = sent.value.dense(), sent.value.bias
        for batch in batches:
            texts = batch.tolist()
            parts = [score_texts(texts[a:b], bias, table) for a, b in groups(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scores(text)


def toxicity_scores(
    df: DataFrame, model: SparseModel, text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Append ``score`` and ``predicted`` (1 from ``threshold`` on) for every whole text."""
    scored = with_results(df, F.struct(score(df.sparkSession, model, column(text_col)).alias("score")), ["score"])
    both = F.struct("score", (F.col("score") >= threshold).cast("int").alias("predicted"))
    return with_results(scored, both, ["score", "predicted"])
