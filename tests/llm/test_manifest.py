"""The Merkle manifest against a plain tree built in memory."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from streakwise.llm import merkle

NAMES = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def path(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    out = []
    for level in tree[:-1]:
        first = at // 8 * 8
        out.append(("".join(level[first:at]), "".join(level[at + 1 : first + 8])))
        at //= 8
    return out


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """By key: what ``trace`` returns for rows of (tree, key, leaf, found)."""
    names = sorted({r[0] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: sorted(r[1:] for r in rows if r[0] == n) for n in names}
    built = {n: levels([r[1] for r in trees[n]]) for n in names}
    top = levels([built[n][-1][0] for n in names])
    out = {}
    for place, name in enumerate(names):
        for at, (key, leaf, found) in enumerate(trees[name]):
            way, folded = path(built[name], at) + path(top, place), found
            for before, after in way:
                folded = digest(before + folded + after)
            proof = digest("".join(a + b for a, b in way))
            out[key] = (leaf, built[name][-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return out


def test_manifest_equals_a_tree_in_memory(spark):
    sizes = {None: 9, "": 1, "b": 1400, "ä": 64, "a": 8, "Z": 513} | {f"name{i}": 2 for i in range(10)}
    rows, key = [], 0
    for name, size in sizes.items():
        for _ in range(size):
            key += 1
            leaf = digest(f"row {key}")
            rows.append((name, key, leaf, leaf if key % 3 else digest(f"changed {key}")))
    df = spark.createDataFrame(rows, "tree string, `the key` long, leaf string, found string").repartition(5)
    got = merkle.trace(df, "tree", "the key", "leaf", "found")
    assert got.columns == ["the key", *NAMES]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(rows)


def test_small_odd_and_empty_tables(spark):
    lone = digest("x")
    df = spark.createDataFrame([("a", 1, lone, 5)], "name string, key int, digest string, tree int")
    row = merkle.trace(df, "name", "key", "digest").first()
    assert tuple(row) == (1, lone, lone, lone, digest(""), lone, True)
    odd = spark.createDataFrame([(None, None, None)] * 3 + [("a", 2, "no digest")], "name string, key int, digest string")
    rows = merkle.trace(odd, "name", "key", "digest").collect()
    assert [r.leaf for r in rows] == [digest("")] * 4 and all(r.verified for r in rows)
    assert merkle.trace(odd.limit(0), "name", "key", "digest").count() == 0


def test_row_digest_parts_values(spark):
    df = spark.createDataFrame([(7, "é:", None), (None, "", "x")], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [digest("1:73:é:-"), digest("-0:1:x")]
