"""Nearest neighbours of vectors by counting collisions on sorted projections.

Vectors are projected on a number of single directions, and each direction keeps its values
sorted. A query opens a window around its own value on every direction. Vectors that lie in
enough windows are compared with the query exactly. As long as too few neighbours are found,
all windows grow with the radius that they stand for, which has the effect of hashing anew
with wider cells but reads only what the wider windows add.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Directions, and half a window's width in standard deviations at the current radius.
DIRECTIONS = 64
WIDTH = 1.4
#: A vector within the radius misses the threshold as often as a normal value is this low.
SURE = 1.0
#: The radii that windows stand for. As long as no vector is near the threshold, they grow
#: by STRIDE at a time.
RADII = np.append(0.1 * 1.1 ** np.arange(32), 2.0)
STRIDE = 7

BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192

FOUND = "query long, id long, score double"


def threshold(directions: int) -> int:
    """Windows in which a vector within the radius lies, but for rare exceptions."""
    inside = erf(WIDTH / sqrt(2))
    return max(1, ceil(directions * inside - SURE * sqrt(directions * inside * (1 - inside))))


@lru_cache(maxsize=4)
def directions(size: int) -> np.ndarray:
    """Random directions for vectors of `size` numbers, at right angles in sets of `size`."""
    draw = np.random.default_rng(size)
    sets = [np.linalg.qr(draw.standard_normal((size, size)))[0]
            for _ in range(ceil(DIRECTIONS / size))]
    return np.concatenate(sets)[:DIRECTIONS]


class Projections:
    """A block of vectors, indexed by sorted arrays of their values on each direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.axes = directions(vectors.shape[1])
        values = self.axes @ (vectors / self.norms[:, None]).T
        order = np.argsort(values, axis=1)
        self.sorted = np.take_along_axis(values, order, axis=1)
        self.place = np.argsort(order, axis=1).astype(np.min_scalar_type(len(ids)))

    def windows(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First place and length of each query's windows: query, radius, direction."""
        at = self.axes @ queries.T
        half = WIDTH * RADII / sqrt(queries.shape[1])
        half[-1] = 2.1  # no value is further away
        edge = lambda reach, side: np.transpose(
            [np.searchsorted(v, a[:, None] + reach, side) for v, a in zip(self.sorted, at)],
            (1, 2, 0)).astype(self.place.dtype)
        first = edge(-half, "left")
        return first, edge(half, "right") - first

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Cosines, each summed in the same order whatever the other rows are."""
        dots = (self.vectors[rows] * query).sum(axis=1)
        return dots / (self.norms[rows] * np.sqrt((query * query).sum()))

    def nearest(self, query: np.ndarray, own: int, first: np.ndarray, length: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the `k` nearest found, best first, ties to the smaller id.

        The windows grow until `k` vectors are found within the radius they stand for:
        anything nearer than the worst of these collides often enough.
        """
        need = threshold(len(self.axes))
        waiting = self.ids != own
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        at, last = 0, len(RADII) - 1
        while True:
            inside = self.place - first[at][:, None] < length[at][:, None]
            hits = inside.view(np.uint8).sum(axis=0, dtype=np.uint8)
            hits *= waiting
            more = np.flatnonzero(hits >= need)
            if len(more):
                waiting[more] = False
                rows = np.append(rows, more)
                scores = np.append(scores, self.scores(more, query))
                best = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[best], scores[best]
            full = len(rows) == k
            if at == last or full and 2 - 2 * scores[-1] <= RADII[at] ** 2:
                return rows, scores
            at = min(at + (1 if 2 * int(hits.max()) >= need else STRIDE), last)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _search(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if rows.num_rows and queries.num_rows:
            index = Projections(rows["id"].to_numpy(), _matrix(rows["vector"]))
            ids, vectors = queries["id"].to_numpy(), _matrix(queries["vector"])
            for at in range(0, len(ids), 256):
                part = vectors[at:at + 256]
                norms = np.sqrt((part * part).sum(axis=1))
                first, length = index.windows(part / norms[:, None])
                for i, (own, query) in enumerate(zip(ids[at:at + 256], part)):
                    found, scores = index.nearest(query, own, first[i], length[i], k)
                    out[0].append(np.full(len(found), own))
                    out[1].append(index.ids[found])
                    out[2].append(scores)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        return pa.table({"query": pa.array(columns[0], pa.int64()),
                         "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return search


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite numbers, and not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The `k` rows of `vectors` with the largest cosine to each row of `queries`.

    Returns `query, rank, id, score`, with rank 1 for the nearest and ties to the smaller
    id; fewer rows where fewer candidates exist. A row is no candidate for a query with
    its own id. Rows without an id, and vectors that are null, zero or hold a null or
    non-finite number, take no part. Vectors are compared with those of equal length.

    Rows and queries are dealt to blocks of bounded size, and each block of queries
    searches each block of rows; only the best of each block are then ranked together.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
                .filter(F.col("id").isNotNull() & comparable(F.col("vector")))
                .withColumn("length", F.size("vector")))
    rows, asked = usable(vectors), usable(queries)
    row_blocks = max(1, ceil(rows.count() / BLOCK_ROWS))
    query_blocks = max(1, ceil(asked.count() / BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("id"), F.lit(row_blocks))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cell, tasks = ["length", "block", "part"], 2 * row_blocks * query_blocks
    rows = rows.withColumn("block", block).withColumn("part", each(query_blocks))
    asked = asked.withColumn("part", part).withColumn("block", each(row_blocks))
    found = (rows.repartition(tasks, *cell).groupBy(*cell)
             .cogroup(asked.repartition(tasks, *cell).groupBy(*cell))
             .applyInArrow(_search(k), FOUND))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query", "rank", "id", "score"))
