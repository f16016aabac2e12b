"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from streakwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(occurrences: list[str], shortest: int, least: int, times: int) -> list[tuple]:
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= shortest and c >= least}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("most", [3, 50_000])
def test_variants_equal_all_pairs(spark, most):
    """Few letters give many near words and ties; small blocks are cut down to single letters."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abÿ", k=rng.randint(4, 9))) for _ in range(400)]
    occurrences = [w for i, w in enumerate(words) for _ in range(1 + 200 // (i + 1))]
    df = spark.createDataFrame([(w, 0) for w in [*occurrences, None, ""]], "word string, n int")
    got = sorted(tuple(r) for r in spelling.variants(df, shortest=5, least=1, times=2, most=most).collect())
    assert got == expected(occurrences, 5, 1, 2)
    assert any(r[1] not in (None, r[2]) for r in got)  # a form that has a form


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "Été ÄB-Ab1a", "x"), (2, None, "x"), (3, "", "x")], "id int, text string, Word string")
    got = spelling.words(df)
    assert got.columns == ["id", "word"]
    assert [tuple(r) for r in got.collect()] == [(1, "Été"), (1, "Äb"), (1, "ab"), (1, "a")]
    assert spelling.variants(got.limit(0)).count() == 0


def test_long_words(spark):
    long = "ab" * 2000
    df = spark.createDataFrame([(long,)] * 9 + [(long[1:],)], "word string")
    rows = {r.word: r.form for r in spelling.variants(df, least=1).collect()}
    assert rows == {long: None, long[1:]: long}
