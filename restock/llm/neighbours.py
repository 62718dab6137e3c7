"""Approximate nearest neighbours by collision-counting hashing.

Each hash is one random projection, kept as a sorted array.  A query opens a
window around its own projection in every array and counts how many windows
each vector falls into.  Virtual rehashing widens all windows together; at
radius r a vector within distance r collides often enough with known
probability, and every vector above that threshold is verified by its exact
distance.  The search ends when the k-th best distance is below r.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.vectors import matrices
from restock.session import Workspace

PROJECTIONS = 80
#: Window half-width as a share of the radius; a vector at distance r then
#: collides in erf(WIDTH / sqrt 2) of the arrays on average.
WIDTH = 0.9
#: Standard deviations below that average at which the threshold lies.
SLACK = 2.5
GROWTH = 1.15
RADII = 12
SEED = 17
ROWS_PER_BLOCK = 16_384


class SortedProjections:
    """The index of one block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.axes = np.random.default_rng(SEED).standard_normal((PROJECTIONS, vectors.shape[1]))
        values = self.axes @ vectors.T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=1)
        spread = vectors - vectors.mean(axis=0)
        self.first_radius = 0.3 * math.sqrt(2 * float((spread ** 2).sum(axis=1).mean())) or 1.0
        hit = math.erf(WIDTH / math.sqrt(2))
        self.threshold = max(1, math.floor(PROJECTIONS * hit - SLACK * math.sqrt(PROJECTIONS * hit * (1 - hit))))

    def search(self, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all verified vectors, the ``k`` nearest among them, without rows ``skip``."""
        n = len(self.vectors)
        centre = self.axes @ query
        counts = np.zeros(n, np.int64)
        checked = np.zeros(n, bool)
        checked[skip] = True
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        low = high = [int(np.searchsorted(s, c)) for s, c in zip(self.sorted, centre)]
        radius = self.first_radius
        while not checked.all():
            # the windows of several radii are looked up at once
            radii = radius * GROWTH ** np.arange(RADII)
            lows = np.stack([s.searchsorted(c - WIDTH * radii) for s, c in zip(self.sorted, centre)], axis=1).tolist()
            highs = np.stack([s.searchsorted(c + WIDTH * radii, "right") for s, c in zip(self.sorted, centre)], axis=1).tolist()
            for radius, new_low, new_high in zip(radii.tolist(), lows, highs):
                entered = [o[a:b] for o, a, b in zip(self.order, new_low, low)]
                entered += [o[a:b] for o, a, b in zip(self.order, high, new_high)]
                counts += np.bincount(np.concatenate(entered), minlength=n)
                low, high = new_low, new_high
                fresh = np.flatnonzero((counts >= self.threshold) & ~checked)
                if len(fresh):
                    checked[fresh] = True
                    rows = np.concatenate([rows, fresh])
                    away = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
                    distances = np.concatenate([distances, away])
                if len(rows) >= k and np.partition(distances, k - 1)[k - 1] <= radius or checked.all():
                    return rows, distances
            radius *= GROWTH
        return rows, distances


def _usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors that can take part: not null or zero, all components finite."""
    v = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                       F.col("embedding").cast("array<double>").alias("embedding"))
    return v.where("vec_id is not null and size(embedding) > 0").where(F.expr(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(embedding, x -> x <> 0)"))


def nearest(vectors: DataFrame, query_every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every query: query_id, rank, vec_id and score (Euclidean distance).

    Queries are the rows whose vec_id is divisible by ``query_every``;
    candidates are all rows but those with the query's own id.  Ties go to the
    smaller vec_id.  Rows with a null id, or a vector that is null, empty,
    zero or holds null or non-finite components, take no part; exact repeats
    of a row count once; vectors are compared with those of equal length.
    Rows are indexed in blocks, one task each, and all queries stream past them;
    each block returns its ``k`` best.
    """
    ws = Workspace(vectors.sparkSession, name="neighbours")
    usable = ws.write(_usable(vectors).distinct(), "vectors")
    blocks = max(1, math.ceil(usable.count() / ROWS_PER_BLOCK))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, indexes = defaultdict(list), {}
        for batch in batches:
            ids, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "asks"))
            for at, matrix in matrices(batch.column("embedding")):
                length, own = matrix.shape[1], asks[at]
                if not own.all():
                    held[length].append((ids[at[~own]], matrix[~own]))
                if own.any() and length in held:
                    # the block's rows come before all queries, so they are complete now
                    rows, values = (np.concatenate(part) for part in zip(*held.pop(length)))
                    indexes[length] = rows, SortedProjections(values)
                if length not in indexes:
                    continue
                rows, index = indexes[length]
                for query_id, query in zip(ids[at[own]], matrix[own]):
                    found, away = index.search(query, k, np.flatnonzero(rows == query_id))
                    best = np.lexsort((rows[found], away))[:k]
                    yield pa.record_batch([np.full(len(best), query_id), rows[found[best]], away[best]],
                                          ["query_id", "vec_id", "score"])

    candidates = usable.select("vec_id", "embedding", F.lit(False).alias("asks"), F.pmod(
        F.xxhash64("vec_id", "embedding"), F.lit(blocks)).cast("int").alias("block"))
    queries = usable.where(F.col("vec_id") % query_every == 0).select(
        "vec_id", "embedding", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = candidates.union(queries).repartitionById(blocks, "block").sortWithinPartitions("asks").mapInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return ws.write(found, "found").distinct().withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
