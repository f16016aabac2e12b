"""Approximate nearest neighbours by multiprobe p-stable hashing and exact reranking.

Random projections, cut into cells, hash each vector to one bucket in each of
several tables.  A query also visits the buckets next to its own, those first
whose cells lie closest to it.  All vectors met in any table are ranked by their
exact distance.  How wide the cells are and how many buckets are visited is set on a
bounded sample, for a wanted share of true neighbours found.  Where no setting
finds that share, every query is compared with every row.

Queries go out in blocks of bounded size; each task compares a block with its own
rows and returns the nearest of them, so no pair of vectors becomes a row
before it is among the nearest ``k`` of its task.  Queries that met fewer than
``k`` vectors are compared with every row.

Vectors that are null, all zero or hold null or non-finite parts take no part, and
neither do those of another length than most.  Ties go to the smaller id, and a
row is no neighbour of a query with its own id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streakwise.llm.text import column, mix
from streakwise.session import shared_folder

TABLES, HASHES = 16, 5
#: Cell width as a multiple of the distance to the k-th neighbour, and the quantiles of that distance to try:
#: among many near copies the median is too narrow for the vectors that stand alone.
WIDTH, QUANTILES = 1.1, (0.5, 0.75, 0.9, 1.0)
PROBES = (1, 4, 12, 24, 48, 96, 243)
WANTED_RECALL = 0.95
SAMPLE_ROWS, SAMPLE_QUERIES = 8_000, 200
#: Vectors in one block of queries, and the sides of the tiles in which tasks compare them.
QUERY_BLOCK, TILE_QUERIES, TILE_ROWS = 32_768, 512, 2_048


@dataclass(frozen=True)
class Hashing:
    """The projections and offsets of all tables, and how many buckets a query visits in each."""

    directions: np.ndarray  # (table, dimension, hash)
    shifts: np.ndarray  # (table, hash)
    width: float
    probes: int

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table] / self.width + self.shifts[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return _key(np.floor(self.cells(vectors, table)).astype(np.int64))

    def visited(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Buckets of each query in order of estimated success: by squared distance to the cells' edges."""
        cells = self.cells(queries, table)
        own = np.floor(cells)
        left = cells - own
        steps = np.array(list(itertools.product((0, -1, 1), repeat=cells.shape[1])))
        below, above = (steps == -1).astype(float), (steps == 1).astype(float)
        effort = left**2 @ below.T + (1 - left) ** 2 @ above.T
        order = np.argsort(effort, axis=1, kind="stable")[:, : self.probes]
        return _key((own[:, None, :] + steps[order]).astype(np.int64))


def _key(cells: np.ndarray) -> np.ndarray:
    key = np.zeros(cells.shape[:-1], np.uint64)
    for i in range(cells.shape[-1]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cells[..., i].view(np.uint64) + np.uint64(1))
    return key


def _met(hashing: Hashing, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which rows each query meets in any table."""
    met = np.zeros((len(queries), len(rows)), bool)
    for table in range(len(hashing.directions)):
        buckets, member = np.unique(hashing.buckets(rows, table), return_inverse=True)
        visited = hashing.visited(queries, table)
        at = np.minimum(np.searchsorted(buckets, visited), len(buckets) - 1)
        query, probe = np.nonzero(buckets[at] == visited)
        hit = np.zeros((len(queries), len(buckets)), bool)
        hit[query, at[query, probe]] = True
        met |= hit[:, member]
    return met


def _squares(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T


def tune(sample: np.ndarray, k: int, seed: int = 7) -> Hashing | None:
    """Fit the cells to the sample and visit as many buckets as the wanted recall takes; None if no setting reaches it."""
    rng = np.random.default_rng(seed)
    dimension = sample.shape[1]
    directions = rng.normal(size=(TABLES, dimension, HASHES))
    shifts = rng.uniform(0, 1, (TABLES, HASHES))
    queries = sample[:SAMPLE_QUERIES]
    squares = _squares(queries, sample)
    squares[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return Hashing(directions, shifts, 1.0, PROBES[-1])
    nearest = np.argpartition(squares, k - 1, axis=1)[:, :k]
    distance = np.sqrt(np.maximum(np.take_along_axis(squares, nearest, 1), 0)).max(axis=1)
    for quantile in QUANTILES:
        width = WIDTH * float(np.quantile(distance, quantile)) or 1.0
        for probes in PROBES:
            hashing = Hashing(directions, shifts, width, probes)
            if np.take_along_axis(_met(hashing, queries, sample), nearest, 1).mean() >= WANTED_RECALL:
                return hashing
    return None


def _nearest(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, hashing: Hashing | None
) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of some rows for each query, by exact distance and then id."""
    # equal vectors are compared once; a query needs no more than the k + 1 smallest ids of each
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, first, copy = np.unique(
        vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel(),
        return_index=True, return_inverse=True,
    )
    by_copy = np.argsort(copy, kind="stable")
    heads = np.searchsorted(copy[by_copy], np.arange(len(first)))
    rank = np.arange(len(copy)) - heads[copy[by_copy]]
    by_copy = by_copy[rank <= k]
    starts = np.searchsorted(copy[by_copy], np.arange(len(first) + 1))
    distinct = vectors[first]
    for q in range(0, len(queries), TILE_QUERIES):
        some, some_ids = queries[q : q + TILE_QUERIES], query_ids[q : q + TILE_QUERIES]
        squares = _squares(some, distinct)
        if hashing:
            squares[~_met(hashing, some, distinct)] = np.inf
        most = min(k + 1, len(distinct))  # one more, for the query's own row
        limit = np.partition(squares, most - 1, axis=1)[:, most - 1 : most]
        query, row = np.nonzero((squares <= limit * (1 + 1e-9) + 1e-9) & np.isfinite(squares))
        exact = np.sqrt(((some[query] - distinct[row]) ** 2).sum(axis=1))
        sizes = starts[row + 1] - starts[row]
        at = np.repeat(starts[row] - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))
        found = pd.DataFrame({
            "query_id": np.repeat(some_ids[query], sizes), "vec_id": ids[by_copy[at]], "score": np.repeat(exact, sizes),
        })
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"])
        yield found.groupby("query_id").head(k)


def usable(vector: Column, dimension: int) -> Column:
    """Whether a vector has the given length, no null or non-finite part, and a part other than zero."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimension) & finite & F.exists(number, lambda x: x != 0), F.lit(False))


def _search(rows: DataFrame, block: pd.DataFrame, k: int, hashing: Hashing | None) -> DataFrame:
    sent = rows.sparkSession.sparkContext.broadcast((block["id"].to_numpy(), np.stack(block["vector"]), hashing))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, queries, how = sent.value
        for batch in batches:
            for a in range(0, len(batch), TILE_ROWS):
                tile = batch.iloc[a : a + TILE_ROWS]
                yield from _nearest(tile["id"].to_numpy(), np.stack(tile["vector"]), query_ids, queries, k, how)

    return rows.mapInPandas(compare, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest rows."""
    shared_folder(df.sparkSession)
    vector = column(vector_col)
    common = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = common["n"] if common else 0
    kept = df.where(usable(vector, dimension) & column(id_col).isNotNull())
    rows = kept.select(column(id_col).alias("id"), vector.cast("array<double>").alias("vector"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = tune(np.stack(sample["vector"]), k)

    asked = kept.where(is_query).select(column(id_col).alias("id"), vector.cast("array<double>").alias("vector"))
    asked = asked.dropDuplicates(["id"])
    blocks = -(-asked.count() // query_block)
    block_of = F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1)))

    def search(queries: DataFrame, how: Hashing | None) -> DataFrame:
        found = df.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")
        for i in range(blocks):
            block = queries.where(block_of == i).toPandas()
            found = found.union(_search(rows, block, k, how)) if len(block) else found
        return _ranked(found, k)

    found = search(asked, hashing).checkpoint()
    if hashing is None:
        return found.select("query_id", "rank", "vec_id", "score")
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti").checkpoint()
    if not short.isEmpty():
        again = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
        found = again.unionByName(search(short, None))
    return found.select("query_id", "rank", "vec_id", "score")
