"""Merkle manifest of a dataset: a digest for every row, and one root over all of them.

The rows of a *tree* (a language, say) are its leaves, in key order.  Every eight
consecutive nodes are hashed into one until a single node is left, and the trees'
roots, in the order of their names, are hashed in the same way into the root.

The tree is persistent.  A leaf whose present digest differs from the recorded one
makes a new version, which copies only the leaf's ancestors and shares all other
nodes.  Leaves are worked on in aligned blocks of ``8 ** BLOCK_LEVELS``: a task builds
the nodes of a block, and copies the ancestors of its changed leaves, first inside
the block and then along the path from the block's root to the top.  The nodes above
the blocks are blocks again, so no task or driver holds a level of the tree.

Null keys come first.  Rows that share a key are ordered by digest.  What isn't a
digest of 64 digits, such as a null, counts as the digest of empty text.  An empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakwise.llm.text import column
from streakwise.session import shared_folder

FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS
#: Characters of a digest in hexadecimal.
HEX = 64

PATHS = "tree long, at long, before array<string>, after array<string>, root string"
TRACED = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for a null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def block_levels(digests: pd.Series, of: int) -> list[str]:
    """The levels of a block in a level of ``of`` nodes, lowest first, each as its joined digests."""
    levels = ["".join(d.hex() for d in digests)]
    for _ in range(min(BLOCK_LEVELS, height(of))):
        below, run = levels[-1], FAN_OUT * HEX
        levels.append("".join(digest(below[i : i + run]) for i in range(0, len(below), run)))
    return levels


def siblings(levels: list[str], at: int) -> Iterator[tuple[str, str]]:
    """The siblings before and after the node ``at`` and after those of its ancestors, up to the block's root."""
    for level in levels[:-1]:
        first, own = at // FAN_OUT * FAN_OUT * HEX, at * HEX
        yield level[first:own], level[own + HEX : first + FAN_OUT * HEX]
        at //= FAN_OUT


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Append ``row``, each row's place in the order of the given columns, from 0."""
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.select("*", F.spark_partition_id().alias("part"), within.alias("within")).checkpoint()
    first, starts = 0, []
    for part, count in sorted(placed.groupBy("part").count().collect()):  # a row for each partition
        starts.append((part, first))
        first += count
    starts = df.sparkSession.createDataFrame(starts, "part int, first long")
    return placed.join(F.broadcast(starts), "part").withColumn("row", F.col("first") + F.col("within")).drop(
        "part", "within", "first"
    )


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The root of every block, as a node of the next level that is worked on."""

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        block, of = block.sort_values("at"), int(block["of"].iloc[0])
        root = block_levels(block["digest"], of)[-1]
        row = (block["tree"].iloc[0], block["at"].iloc[0] // BLOCK, -(-of // BLOCK), bytes.fromhex(root))
        return pd.DataFrame([row], columns=["tree", "at", "of", "digest"])

    blocks = nodes.select("tree", "at", "of", "digest").groupBy("tree", F.floor(F.col("at") / BLOCK))
    return blocks.applyInPandas(fold, "tree long, at long, of long, digest binary").checkpoint()


def _paths(nodes: DataFrame) -> DataFrame:
    """For every node, the siblings on the way to its tree's root, level by level, and that root."""
    if nodes.where(F.col("of") > 1).isEmpty():
        none = F.array().cast("array<string>")
        return nodes.select("tree", "at", none.alias("before"), none.alias("after"), F.lower(F.hex("digest")).alias("root"))

    def extend(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("at"), above.iloc[0]
        levels, rows = block_levels(block["digest"], int(block["of"].iloc[0])), []
        for i, at in enumerate(block["at"]):
            path = list(siblings(levels, i))
            before, after = ([pair[side] for pair in path] for side in (0, 1))
            rows.append((above["tree"], at, [*before, *above["before"]], [*after, *above["after"]], above["root"]))
        return pd.DataFrame(rows, columns=["tree", "at", "before", "after", "root"])

    return _by_block(nodes, _paths(_block_roots(nodes))).applyInPandas(extend, PATHS)


def _by_block(nodes: DataFrame, above: DataFrame):
    """Each block of nodes together with the row of its root in ``above``."""
    return nodes.groupBy("tree", F.floor(F.col("at") / BLOCK)).cogroup(above.groupBy("tree", "at"))


def _digest_bytes(name: str) -> Column:
    """A column of hexadecimal digests in binary form."""
    known = F.when(F.length(column(name)) == HEX, F.unhex(column(name)))
    return F.coalesce(known, F.unhex(F.lit(digest(""))))


def trace(df: DataFrame, tree_col: str, key_col: str, leaf_col: str, found_col: str | None = None) -> DataFrame:
    """Check each row's present digest against the manifest of the recorded ones.

    ``leaf_col`` holds the recorded digests in hexadecimal and ``found_col`` the present
    ones (the same if not given).  Returned per row, under the input's name for the key:
    ``leaf``, ``subroot`` (its tree's root), ``root``, ``proof_sha256`` (digest of all
    siblings on the way to the root), ``folded_root`` (the root of the version that holds
    the present leaf) and ``verified`` (whether that is the recorded root).
    """
    shared_folder(df.sparkSession)
    rows = df.select(
        column(tree_col).alias("name"),
        column(key_col).alias("key"),
        _digest_bytes(leaf_col).alias("digest"),
        _digest_bytes(found_col or leaf_col).alias("found"),
    ).checkpoint()  # sorting samples its input first, which would digest the texts twice
    rows = numbered(rows, "name", "key", "digest", "found")
    trees = numbered(rows.groupBy("name").agg(F.min("row").alias("start"), F.count("*").alias("of")), "name")
    trees = trees.withColumnsRenamed({"row": "tree", "name": "tree_name"}).checkpoint()
    leaves = rows.join(trees, F.col("name").eqNullSafe(F.col("tree_name")))
    leaves = leaves.select(F.col("key").cast("string").alias("key"), "digest", "found", "tree", "of", (F.col("row") - F.col("start")).alias("at"))

    blocks = _paths(_block_roots(leaves)).checkpoint()
    roots = blocks.where("at = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).cast("long").alias("of"),
        F.unhex("root").alias("digest"),
    )
    top = _paths(roots).select(F.col("at").alias("tree"), *(F.col(c).alias(f"top_{c}") for c in ("before", "after", "root")))
    blocks = blocks.join(top, "tree").select(
        "tree", "at", F.concat("before", "top_before").alias("before"), F.concat("after", "top_after").alias("after"),
        F.col("root").alias("subroot"), F.col("top_root").alias("root"),
    )
    traced = _by_block(leaves, blocks).applyInPandas(_trace_block, TRACED)
    return traced.select(F.col("key").cast(rows.schema["key"].dataType).alias(key_col), *traced.columns[1:])


def _trace_block(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    leaves, above = leaves.sort_values("at"), above.iloc[0]
    levels = block_levels(leaves["digest"], int(leaves["of"].iloc[0]))
    upper = list(zip(above["before"], above["after"], strict=True))
    rows = []
    for i, (key, leaf, found) in enumerate(zip(leaves["key"], leaves["digest"], leaves["found"], strict=True)):
        path = [*siblings(levels, i), *upper]
        folded = above["root"]
        if found != leaf:  # a new version: copies of the ancestors, all else shared
            folded = found.hex()
            for before, after in path:
                folded = digest(before + folded + after)
        proof = digest("".join(before + after for before, after in path))
        rows.append((key, leaf.hex(), above["subroot"], above["root"], proof, folded, folded == above["root"]))
    return pd.DataFrame(rows, columns=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
