"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

A document is the set of its runs of five words; two documents are linked when
the Jaccard similarity of their sets is at least 0.8, and linked documents form
one group.

**Signatures.**  Darts are thrown at the plane of (element, weight, rank) by
hashing, the same darts for every document.  A document catches those that fall
within its elements' weights, and each coordinate of the signature keeps the
caught dart of the lowest rank.  Only ranks up to a bound that fills all
coordinates are thrown, so the cost is the number of elements plus a constant,
not their product with the signature's length.  Coordinates of two documents agree with the
probability of their (weighted) Jaccard similarity.

**Joins.**  Documents with equal sets are one node.  Nodes that agree on a whole
band of coordinates meet in a bucket.  A bucket first links its members to its
least and its greatest node only, so a thousand copies give two thousand
pairs and not a million.  Every pair is checked on the full sets.  Where
several groups still meet in a bucket afterwards, all documents of different groups
are compared in tiles of bounded size, so no link between the groups is missed.  The
largest group's documents are never compared with each other: a million near copies
that meet one other document cost a million comparisons.  With 56 bands of 8, a
pair at similarity 0.8 shares a bucket with probability 0.99997.

Texts with fewer than five words are one run of all their words.  Texts without
words are compared as they stand.  Null texts are in no group but their own.
Rows that agree in both id and text are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.llm.components import connected_components
from streakwise.llm.text import Words, column, groups, mix, ranges
from streakwise.session import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 56, 8
#: Nodes of a bucket in one part; a task compares two parts at a time.
TILE_NODES = 256


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word runs of all texts, text after text and sorted, and each text's offsets."""
    words = Words(texts)
    hashes, owner = words.hashes(), words.text_of_word()
    counts = np.diff(words.offsets)
    place = np.arange(len(owner)) - words.offsets[:-1][owner]
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(size):  # a text shorter than the run gives one run of what there is
        at = np.minimum(np.arange(len(hashes)) + i, max(len(hashes) - 1, 0))
        held = place + i < counts[owner]
        runs = np.where(held, runs * np.uint64(0x9E3779B97F4A7C15) + hashes[at], runs)
    begins = place <= np.maximum(counts - size, 0)[owner]
    runs, owner = mix(runs[begins]), owner[begins]
    bare = np.flatnonzero((counts == 0) & np.array([t is not None for t in texts], bool))
    whole = [int.from_bytes(pd.util.hash_array(np.array([texts[i]], object)).tobytes(), "little") for i in bare]
    runs, owner = np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([owner, bare])
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def dart_signatures(
    elements: np.ndarray, offsets: np.ndarray, length: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """DartMinHash signatures, one row of ``length`` values for each weighted set.

    Set ``i`` holds ``elements[offsets[i]:offsets[i + 1]]``; weights are 1 unless
    given, and positive.  A signature value names the dart kept there; an empty set has zeros.
    """
    weights = np.ones(len(elements)) if weights is None else np.asarray(weights, float)
    sets = len(offsets) - 1
    kept = np.full(sets * length, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(offsets))
    total = np.bincount(owner, weights, sets)
    bound = np.ceil((length * (np.log(length) + 2)) / np.maximum(total, 1e-300))  # ranks that fill the signature
    reached, pending = np.zeros(sets), np.flatnonzero(total > 0)
    strips = np.ceil(weights).astype(np.int64)  # an element's weight is cut into strips of width 1
    while len(pending):
        waiting = np.zeros(sets, bool)
        waiting[pending] = True
        mine = np.flatnonzero(waiting[owner])
        mine, strip = np.repeat(mine, strips[mine]), ranges(np.zeros(len(mine), np.int64), strips[mine])
        bands = (bound - reached)[owner[mine]].astype(np.int64)
        cell, strip = np.repeat(mine, bands), np.repeat(strip, bands)
        rank = ranges(reached[owner[mine]].astype(np.int64), bands)
        region = mix(elements[cell] ^ mix(strip.astype(np.uint64) << np.uint64(32) | rank.astype(np.uint64)))
        # the number of darts in a region of area 1 follows the Poisson distribution
        chance = region.astype(np.float64) / 2.0**64
        darts = np.searchsorted(_POISSON, chance, "right")
        cell, strip, rank = np.repeat(cell, darts), np.repeat(strip, darts), np.repeat(rank, darts)
        dart = mix(np.repeat(region, darts) + ranges(np.ones(len(darts), np.int64), darts).astype(np.uint64))
        if weights.max(initial=1) != 1 or weights.min(initial=1) != 1:
            height = mix(dart).astype(np.float64) / 2.0**64
            hit = strip + height < weights[cell]
            cell, rank, dart = cell[hit], rank[hit], dart[hit]
        # the value holds the rank above, to keep the lowest, and the dart's own bits below
        place = (dart >> np.uint64(40)) % np.uint64(length)
        value = (rank.astype(np.uint64) << np.uint64(44)) | (mix(dart ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(20))
        np.minimum.at(kept, owner[cell] * length + place.astype(np.int64), value)
        reached[pending], bound[pending] = bound[pending], 2 * bound[pending]
        open_sets = (kept.reshape(sets, length) == np.iinfo(np.uint64).max).any(axis=1)
        pending = pending[open_sets[pending]]
    kept = kept.reshape(sets, length)
    kept[total <= 0] = 0
    return kept


_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 20)]))


def band_keys(signatures: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates."""
    cut = signatures.reshape(len(signatures), bands, rows)
    key = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), cut.shape[:2]).copy()
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, i])
    return key


def _features(docs: DataFrame) -> DataFrame:
    """Append ``node`` (a hash of the document's whole set, null for null texts) and its band keys."""

    @F.pandas_udf("struct<node: long, bands: array<long>>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        texts, nodes, keys = texts.tolist(), [], []
        for a, b in groups(texts):
            runs, offsets = shingle_sets(texts[a:b])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(runs))])
            nodes += mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64).tolist()
            keys += list(band_keys(dart_signatures(runs, offsets, BANDS * ROWS)).view(np.int64))
        return pd.DataFrame({"node": nodes, "bands": keys})

    signed = docs.withColumn("signed", sign("text"))
    present = F.col("text").isNotNull()
    return signed.select(
        "id", "text_hash", F.when(present, F.col("signed.node")).alias("node"), F.col("signed.bands").alias("bands")
    )


def _sets(wanted: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The whole set (``runs``) of each ``node`` of ``wanted``."""

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        texts, out = texts.tolist(), []
        for a, b in groups(texts):
            runs, offsets = shingle_sets(texts[a:b])
            out += np.split(runs.view(np.int64), offsets[1:-1])
        return pd.Series(out)

    chosen = nodes.join(wanted.select("node").distinct(), "node").select("id", "text_hash", "node")
    texts = docs.join(chosen, docs["id"].eqNullSafe(chosen["id"]) & (docs["text_hash"] == chosen["text_hash"]))
    return texts.select("node", "text").dropDuplicates(["node"]).select("node", sets("text").alias("runs")).checkpoint()


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("runs").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("runs").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - shared
    return pairs.join(left, "a").join(right, "b").where(shared >= similarity * either).select("a", "b")


def links_between(
    nodes: np.ndarray, components: np.ndarray, parts: np.ndarray, runs: list[np.ndarray], similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of different components among a tile's nodes; of two parts, only pairs across them."""
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    _, run, held_by = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    common = held_by[run] > 1
    _, run = np.unique(run[common], return_inverse=True)
    holds = np.zeros((len(runs), int(run.max(initial=-1)) + 1), np.float32)
    holds[np.repeat(np.arange(len(runs)), sizes)[common], run] = 1
    shared = holds @ holds.T
    close = shared >= similarity * (sizes[:, None] + sizes - shared)
    close &= (nodes[:, None] < nodes) & (components[:, None] != components)
    if len(np.unique(parts)) > 1:
        close &= parts[:, None] != parts
    a, b = np.nonzero(close)
    return nodes[a], nodes[b]


def _tiles(buckets: DataFrame) -> DataFrame:
    """Each node once for every tile (``bucket``, ``x``, ``y``) in which it is compared.

    A bucket's nodes are dealt into parts, and a pair of parts is a tile of bounded
    size.  In buckets of several parts the largest component has parts of its own, which
    meet those of the other nodes only.
    """
    apart = F.when(F.col("members") > TILE_NODES, F.col("largest.count")).otherwise(0)
    parts = F.ceil((F.col("members") - apart) / TILE_NODES).cast("int")
    own_parts = F.ceil(apart / TILE_NODES).cast("int")
    of_largest = (apart > 0) & (F.col("component") == F.col("largest.component"))
    own_part = parts + F.pmod(F.xxhash64("node"), F.greatest(own_parts, F.lit(1)))
    part = F.when(of_largest, own_part).otherwise(F.pmod(F.xxhash64("node"), parts)).cast("int")
    met = F.sequence(F.lit(0), F.when(of_largest, parts).otherwise(parts + own_parts) - 1)
    dealt = buckets.select("bucket", "node", "component", part.alias("part"), F.explode(met).alias("other"))
    return dealt.select(
        "bucket", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "part", "node", "component"
    )


def _tiled_links(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the components that meet in ``buckets``.

    Its columns are ``bucket``, ``members``, ``largest`` (``count`` and ``component`` of the
    component with most nodes there), ``node`` and ``component``.
    """
    tiles = _tiles(buckets)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        columns = (tile[c].to_numpy() for c in ("node", "component", "part"))
        a, b = links_between(*columns, tile["runs"].tolist(), similarity)
        return pd.DataFrame({"a": a, "b": b})

    return tiles.join(sets, "node").groupBy("bucket", "x", "y").applyInPandas(compare, "a long, b long").distinct()


def duplicate_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: ``id_col``, ``text_hash``, ``group_id`` and ``kept``.

    ``group_id`` is the smallest id of the document's group, and ``kept`` marks
    the one document that stands for it.
    """
    shared_folder(df.sparkSession)
    text = column(text_col)
    docs = df.select(column(id_col).alias("id"), F.coalesce(F.xxhash64(text), F.lit(0)).alias("text_hash"), text.alias("text"))
    features = _features(docs).checkpoint()
    nodes = features.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    nodes = nodes.select("node", "first.id", "first.text_hash")

    members = features.where("node IS NOT NULL").select("node", F.explode("bands").alias("bucket"))
    ends = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    ends = ends.checkpoint()  # joins with a checkpointed side can split a bucket that holds a large share of all nodes
    met = members.join(ends, "bucket").distinct().checkpoint()
    to_ends = met.select("node", F.explode(F.array("low", "high")).alias("end")).where("node != end")
    pairs = to_ends.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    links = _similar(pairs, _sets(ends, docs, nodes), similarity).checkpoint()
    found = connected_components(links)

    # where several groups still meet in a bucket, look for links between them; up to three nodes are all compared
    grouped = met.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = grouped.groupBy("bucket", "component").count()
    several = sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"), F.max(F.struct("count", "component")).alias("largest"), F.count("*").alias("met")
    )
    several = several.where("met > 1 AND members > 3").drop("met").checkpoint()
    still = grouped.join(several, "bucket").select("bucket", "members", "largest", "node", "component").checkpoint()
    if not still.isEmpty():
        links = links.union(_tiled_links(still, _sets(still, docs, nodes), similarity)).checkpoint()
        found = connected_components(links)

    named = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = named.groupBy("component").agg(F.min(F.struct("id", "text_hash")).alias("first"))
    named = named.join(firsts.checkpoint(), "component").select("node", "first")
    rows = features.select("id", "text_hash", "node").distinct().join(named, "node", "left")
    own = F.coalesce("first", F.struct("id", "text_hash"))
    return rows.select(
        F.col("id").alias(id_col), "text_hash", own["id"].alias("group_id"),
        (own["id"].eqNullSafe(F.col("id")) & (own["text_hash"] == F.col("text_hash"))).alias("kept"),
    )


def without_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The rows of ``df`` with one document of each group; the others go."""
    found = duplicate_groups(df, id_col, text_col, similarity).where("kept")
    kept = found.select(column(id_col).alias("__id"), F.col("text_hash").alias("__hash"))
    keyed = df.withColumn("__hash", F.coalesce(F.xxhash64(column(text_col)), F.lit(0))).withColumn("__id", column(id_col))
    same = keyed["__id"].eqNullSafe(kept["__id"]) & (keyed["__hash"] == kept["__hash"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["__id", "__hash"]).drop("__id", "__hash")
