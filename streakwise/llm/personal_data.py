"""Personal data in whole texts: fixed formats, and further spans chosen by boosted trees.

Addresses, card and phone numbers in a standard format are always reported.
Beside them, high-recall generators propose spans that may overlap: anything
around an ``@``, long digit groups, long opaque strings.  Gradient-boosted trees
judge each by its format and its surroundings, and a threshold per generator,
set on held-out candidates for a wanted precision, decides what is added.

The trees learn from all candidates of the corpus itself.  Those confirmed by a
checkable format (or, for secrets, by the name before them) are positive examples,
and the rest negative.  What the trees add are spans that look like confirmed ones
but fail the strict form, such as a card number with a typing error.  Candidates
with equal features are counted together, and each level of a tree is one pass over
the counts.  Many counts stay distributed, and only sums over them are collected.

Null and empty texts have no spans.  Offsets count code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import operator
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from streakwise.llm.text import column, with_results

BASE_KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: High-recall patterns of the generators; their spans may overlap.
GENERATORS = {
    "contact": re.compile(r"(?<!\S)[^\s@]{1,64}(?:@| ?[(\[]at[)\]] ?)[^\s@]{2,255}"),
    "number": re.compile(r"(?<![0-9])[0-9][0-9 ().,/-]*[0-9]"),
    "secret": re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}"),
}
CREDENTIAL = re.compile(r"(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)\W{1,5}$", re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}$")

PRECISION = 0.98
TREES, DEPTH, RATE, BINS = 30, 3, 0.3, 32
#: Derivatives are rounded to this fraction, so that their sums don't depend on the order of the rows.
UNIT = 2.0**-20
#: Thresholds are multiples of one in so many.
STEPS = 2**14
#: Up to so many patterns are few enough to go over them without a Spark job per pass.
FEW_PATTERNS = 100_000
#: How the counts of patterns are packed.
COUNTS = {"held": np.bool_, "n": np.int64, "right": np.int64}

Span = tuple[str, int, int]


def luhn_valid(digits: str) -> bool:
    """The check digit of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Found from each ``@`` outwards: the name before it cannot reach past an earlier ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield "email", at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str | None) -> list[Span]:
    """Spans in a standard format, by start and then kind; matches of one kind don't overlap."""
    if not text:
        return []
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in m.group().split("."))):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            found.append(("card", m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", m.start(), m.end()))
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def candidates(text: str | None) -> list[Span]:
    """What the generators propose, strict matches included."""
    if not text:
        return []
    return [(k, m.start(), m.end()) for k, p in GENERATORS.items() for m in p.finditer(text)]


def features(text: str, span: Span) -> list[int]:
    """Format and context of one candidate as small whole numbers."""
    kind, a, b = span
    body = text[a:b]
    classes = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.isalpha() else "." for c in body]
    groups = re.findall(r"[0-9]+", body)
    before, after = text[max(0, a - 2) : a], text[b : b + 1]
    values = [
        list(GENERATORS).index(kind), b - a, classes.count("d"), classes.count("U"), classes.count("l"),
        classes.count("."), sum(x != y for x, y in zip(classes, classes[1:], strict=False)), len(set(body)),
        len(groups), max(map(len, groups), default=0), body.count("."), body.count("@"), len(body.rpartition(".")[2]),
        int("+" in before), int("(" in before), int("=" in before or ":" in before or '"' in before),
        int(after.isalnum()), int(bool(before[-1:].strip())),
    ]
    return [min(v, BINS - 1) for v in values]


def confirmed(text: str, span: Span, base: list[Span]) -> bool:
    """Whether a checkable format or a credential's name vouches for a candidate."""
    kind, a, b = span
    if kind == "secret":
        return bool(ACCESS_KEY.match(text[a:b]) or CREDENTIAL.search(text[max(0, a - 24) : a]))
    wanted = ("email",) if kind == "contact" else ("ip", "card", "phone")
    return any(k in wanted and s < b and a < e and (e - s) * 2 > b - a for k, s, e in base)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of ``DEPTH`` levels over binned features, and a threshold per generator."""

    splits: np.ndarray  # (tree, node, [feature, largest bin to the left])
    leaves: np.ndarray  # (tree, leaf)
    start: float
    thresholds: tuple[float, ...]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for splits, leaves in zip(self.splits, self.leaves, strict=True):
            total += leaves[_node(x, splits, DEPTH)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


class Patterns(NamedTuple):
    """Candidates with equal features, counted together: ``n`` of them, ``right`` of which are confirmed."""

    x: np.ndarray
    held: np.ndarray  # whether they set the thresholds rather than the trees
    n: np.ndarray
    right: np.ndarray

    def part(self, held: bool) -> Patterns:
        return Patterns(*(v[self.held == held] for v in self))


#: Adds up what a function gives for the patterns of each part of the corpus.
Sums = Callable[[Callable[[Patterns], np.ndarray]], np.ndarray]


def _node(x: np.ndarray, splits: np.ndarray, level: int) -> np.ndarray:
    """The node of a tree's ``level`` that each row falls into, from 0."""
    node = np.zeros(len(x), np.int64)
    for _ in range(level):
        feature, cut = splits[node].T
        node = 2 * node + 1 + (x[np.arange(len(x)), feature] > cut)
    return node - (2**level - 1)


def _histograms(patterns: Patterns, model: BoostedTrees, splits: np.ndarray, level: int) -> np.ndarray:
    """The loss's first and second derivatives by node of the level, feature and bin."""
    x, _, n, right = patterns.part(held=False)
    p, width = model.probabilities(x), x.shape[1]
    cell = (_node(x, splits, level)[:, None] * width + np.arange(width)) * BINS + x
    sums = [
        np.bincount(cell.ravel(), np.repeat(np.rint(v / UNIT), width), 2**level * width * BINS)
        for v in (n * p - right, n * p * (1 - p))
    ]
    return np.stack(sums).reshape(2, 2**level, width, BINS)


def _grow(total: Sums, model: BoostedTrees) -> tuple[np.ndarray, np.ndarray]:
    """One more tree for the model, level by level."""
    splits = np.tile([0, BINS], (2**DEPTH - 1, 1))
    for level in range(DEPTH):
        g, h = UNIT * total(partial(_histograms, model=model, splits=splits, level=level)).cumsum(3)
        all_g, all_h = g[:, :, -1:], h[:, :, -1:]
        gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
        best = gain.reshape(2**level, -1).argmax(axis=1)
        splits[2**level - 1 : 2 ** (level + 1) - 1] = np.stack([best // BINS, best % BINS], axis=1)
    left = [v.reshape(len(best), -1)[np.arange(len(best)), best] for v in (g, h)]
    g, h = (np.stack([v, every[:, 0, 0] - v], axis=1).ravel() for v, every in zip(left, (all_g, all_h), strict=True))
    return splits, -RATE * g / (h + 1)


def _held_counts(patterns: Patterns, model: BoostedTrees) -> np.ndarray:
    """Held-out candidates, and confirmed ones among them, by generator and step of probability."""
    x, _, n, right = patterns.part(held=True)
    cell = x[:, 0] * (STEPS + 1) + np.floor(model.probabilities(x) * STEPS).astype(np.int64)
    kinds = len(GENERATORS)
    return np.stack([np.bincount(cell, v, kinds * (STEPS + 1)) for v in (n, right)]).reshape(2, kinds, -1)


def boost(total: Sums, precision: float = PRECISION) -> BoostedTrees:
    """Grow the trees on the patterns that are not held out, and set the thresholds on the others."""
    n, right = np.zeros(2) + total(lambda patterns: np.array([patterns.n.sum(), patterns.right.sum()], float))
    start = float(np.log((right + 0.5) / (n - right + 0.5)))
    splits, leaves = np.zeros((0, 2**DEPTH - 1, 2), np.int64), np.zeros((0, 2**DEPTH))
    model = BoostedTrees(splits, leaves, start, (2.0,) * len(GENERATORS))
    if not n:
        return model
    for _ in range(TREES):
        grown = _grow(total, model)
        splits, leaves = (np.concatenate([v, [new]]) for v, new in zip((model.splits, model.leaves), grown, strict=True))
        model = BoostedTrees(splits, leaves, start, model.thresholds)
    thresholds = []
    for found, confirmed_ones in zip(*total(partial(_held_counts, model=model)), strict=True):
        # Unconfirmed candidates that look just like confirmed ones are what is to be added, so they come after them.
        above, right_above = (v[::-1].cumsum()[::-1] - v for v in (found, confirmed_ones))
        least = above + np.maximum(confirmed_ones, 1)
        good = np.flatnonzero((found > 0) & (right_above + confirmed_ones >= precision * least))
        thresholds.append(max(0.5, float(good[0]) / STEPS) if len(good) else 2.0)
    return BoostedTrees(model.splits, model.leaves, start, tuple(thresholds))


def fit_trees(x: np.ndarray, y: np.ndarray, precision: float = PRECISION) -> BoostedTrees:
    """Boost on four fifths of the given candidates and set the thresholds on the rest."""
    patterns = Patterns(x, np.arange(len(y)) % 5 == 4, np.ones(len(y)), y)
    return boost(lambda work: work(patterns), precision)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> BoostedTrees:
    """Fit on the candidates of all documents; one in five, chosen by document and place, sets the thresholds.

    Without any candidate the model adds no spans.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                base = base_spans(text)
                for c in candidates(text):
                    held = zlib.crc32(b"%d:%d" % (doc, c[1])) % 5 == 4
                    seen[bytes(features(text, c)), held, confirmed(text, c, base)] += 1
            yield pd.DataFrame([(x, h, n, n * y) for (x, h, y), n in seen.items()], columns=["x", "held", "n", "right"])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [b"".join(batch["x"]), *(batch[c].to_numpy(t).tobytes() for c, t in COUNTS.items())]
            yield pd.DataFrame([columns], columns=["x", *COUNTS])

    def unpack(row: Row) -> Patterns:
        held, n, right = (np.frombuffer(row[c], t) for c, t in COUNTS.items())
        return Patterns(np.frombuffer(row["x"], np.uint8).reshape(len(n), -1).astype(np.int64), held, n, right)

    texts = docs.select(F.xxhash64(column(id_col), column(text_col)).alias("doc"), column(text_col).alias("text"))
    spans = texts.mapInPandas(describe, "x binary, held boolean, n long, right long")
    counted = spans.groupBy("x", "held").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
    packed = counted.mapInPandas(pack, "x binary, held binary, n binary, right binary").rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if packed.map(lambda row: len(unpack(row).n)).sum() <= FEW_PATTERNS:
            parts = [unpack(row) for row in packed.collect()]
            return boost(lambda work: sum(map(work, parts)))
        return boost(lambda work: packed.treeAggregate(0.0, lambda sums, row: sums + work(unpack(row)), operator.add))
    finally:
        packed.unpersist()


def all_spans(texts: list[str | None], model: BoostedTrees) -> list[tuple[list[Span], list[Span]]]:
    """Base spans, and base and added spans together, of each text.

    Added ones overlap nothing else, but a secret may hold smaller spans: long keys contain valid numbers by chance.
    """
    base = [base_spans(t) for t in texts]
    proposed = [(i, c) for i, t in enumerate(texts) for c in candidates(t)]
    out = [list(b) for b in base]
    owners: dict[int, np.ndarray] = {}  # for each character of a text, the number of the last span on it, from 1
    if proposed:
        x = np.array([features(texts[i], c) for i, c in proposed], np.int64)
        p = model.probabilities(x)
        wanted = np.flatnonzero(p >= np.array(model.thresholds)[x[:, 0]])
        for k in wanted[np.argsort(-p[wanted], kind="stable")]:
            i, (kind, a, b) = proposed[k]
            if i not in owners:
                owners[i] = np.zeros(len(texts[i]), np.int32)
                for number, (_, s, e) in enumerate(out[i], 1):
                    owners[i][s:e] = number
            met = [out[i][number - 1] for number in np.unique(owners[i][a:b]) if number]
            if not met or kind == "secret" and all(a <= s and e <= b and (e - s) * 2 < b - a for _, s, e in met):
                out[i].append((kind, a, b))
                owners[i][a:b] = len(out[i])
    order = [*BASE_KINDS, *GENERATORS]
    return [(b, sorted(o, key=lambda s: (s[1], order.index(s[0])))) for b, o in zip(base, out, strict=True)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, a, b in spans:
        if a >= done:
            out += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, b)
    return "".join([*out, text[done:]])


def personal_data(df: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """Append counts of the base spans by kind, their digest ``base_sha256``, and all ``spans``."""
    sent = df.sparkSession.sparkContext.broadcast(model)
    names = [*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"]

    @F.pandas_udf("struct<n_email: long, n_ip: long, n_card: long, n_phone: long, base_sha256: string, spans: string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for base, every in all_spans(texts.tolist(), sent.value):
            kinds = [k for k, _, _ in base]
            digest = hashlib.sha256(joined(base).encode()).hexdigest()
            rows.append((*map(kinds.count, BASE_KINDS), digest, joined(every)))
        return pd.DataFrame(rows, columns=names)

    return with_results(df, find(column(text_col)), names)


def redacted(df: DataFrame, model: BoostedTrees, text_col: str = "text") -> DataFrame:
    """The same rows with all personal data in the text column replaced; null texts stay null."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        texts = texts.tolist()
        found = all_spans(texts, sent.value)
        return pd.Series([t and redact(t, s) for t, (_, s) in zip(texts, found, strict=True)], dtype=object)

    return df.select(*(clean(column(c)).alias(c) if c == text_col else column(c) for c in df.columns))
