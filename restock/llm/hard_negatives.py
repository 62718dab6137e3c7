"""Hard negatives from candidate lists that clusters of anchors share.

For every cluster of anchors, the candidates of a block are sorted once by an
upper bound on their score: no anchor of the cluster is further from the
cluster's centre than its spread, so the angle between centre and candidate
less that spread bounds the inner product (MAXIMUS; Abuzaid et al., 2019).
Each anchor then walks down the list, and stops where the bound shows that no
later candidate can enter its result.  The results are exact.

Candidates stay in their block, one task each; the anchors stream past them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.vectors import finite_vectors, matrices, units
from restock.session import Workspace

#: Components in a block of candidates, which one task holds.
BLOCK_VALUES = 1 << 19
ANCHORS_PER_CLUSTER = 32
#: Candidates of the first step down a list; each later step doubles the way.
FIRST_STEP = 512
#: Relative room for rounding in the bounds.
SLACK = 1e-9
ALL = 1 << 62
FOUND = "anchor_id long, slot int, vec_id long, score long"


def clusters(directions: np.ndarray) -> np.ndarray:
    """Cluster number of every anchor, by a few steps of spherical k-means."""
    count = math.ceil(len(directions) / ANCHORS_PER_CLUSTER)
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(5):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = units(sums)
    return nearest


class Candidates:
    """A block of candidates of equal vector length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.lengths = np.linalg.norm(rows, axis=1)
        self.directions = units(rows)

    def shared_list(self, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the candidates for a cluster of anchors, and their bounds for anchors of length one."""
        centre = units(directions.mean(axis=0, keepdims=True))[0]
        spread = np.arccos(np.clip(directions @ centre, -1, 1)).max()
        angle = np.arccos(np.clip(self.directions @ centre, -1, 1))
        bound = self.lengths * (np.cos(np.maximum(angle - spread, 0)) + SLACK)
        order = np.argsort(-bound, kind="stable")
        return order, bound[order]

    def search(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, ranges: list, k: int,
               same_label: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """The best ``k`` candidates of every anchor for each of its score ranges: anchor, slot, ids, scores."""
        directions, lengths = units(anchors), np.linalg.norm(anchors, axis=1)
        group = clusters(directions)
        for g in np.unique(group):
            members = np.flatnonzero(group == g)
            order, bound = self.shared_list(directions[members])
            row_ids, row_labels = self.ids[order], self.labels[order]
            scores = np.empty((len(members), len(order)))
            walking, start, stop = np.arange(len(members)), 0, FIRST_STEP
            while len(walking):
                scores[walking, start:stop] = anchors[members[walking]] @ self.rows[order[start:stop]].T
                ended = []
                for w in walking:
                    a, reached = members[w], min(stop, len(order))
                    fits = ((row_labels[:reached] == labels[a]) == same_label) & (row_ids[:reached] != ids[a])
                    own, own_ids = scores[w, :reached][fits], row_ids[:reached][fits]
                    ahead = -math.inf if reached == len(order) else bound[reached] * lengths[a]
                    results = [best(own, own_ids, low, high, k) for low, high in ranges[a]]
                    if all(ahead < low or (len(s) == k and s[-1] > ahead)
                           for (_, s), (low, _) in zip(results, ranges[a])):
                        ended.append(w)
                        yield from ((a, slot, *result) for slot, result in enumerate(results))
                walking = np.setdiff1d(walking, ended)
                start, stop = stop, 2 * stop


def best(scores: np.ndarray, ids: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` highest scores from ``low`` to ``high``; ties go to the smaller id."""
    fits = np.flatnonzero((scores >= low) & (scores <= high))
    if len(fits) > k:
        fits = fits[scores[fits] >= np.partition(scores[fits], len(fits) - k)[len(fits) - k]]
    fits = fits[np.lexsort((ids[fits], -scores[fits]))[:k]]
    return ids[fits], scores[fits]


def _stream_past(rows: DataFrame, blocks: int, anchors: DataFrame, scale: int, k: int, same_label: bool) -> DataFrame:
    """Best ``k`` rows of every block for each anchor and score range (``low``, ``high``)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ready = {}, {}
        for batch in batches:
            low = batch.column("low")
            is_anchor = low.is_valid().to_numpy(zero_copy_only=False)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            for at, matrix in matrices(batch.column("embedding")):
                matrix, dim = np.floor(scale * matrix), matrix.shape[1]
                own = ~is_anchor[at]
                if own.any():
                    held.setdefault(dim, []).append((ids[at[own]], labels[at[own]], matrix[own]))
                if own.all() or dim not in held and dim not in ready:
                    continue
                if dim in held:
                    ready[dim] = Candidates(*(np.concatenate(part) for part in zip(*held.pop(dim))))
                at, matrix = at[~own], matrix[~own]
                ranges = [list(zip(low[i].as_py(), batch.column("high")[i].as_py())) for i in at.tolist()]
                for a, slot, found, scores in ready[dim].search(ids[at], labels[at], matrix, ranges, k, same_label):
                    yield pa.record_batch(
                        [np.full(len(found), ids[at[a]]), np.full(len(found), slot, np.int32), found,
                         scores.astype(np.int64)], ["anchor_id", "slot", "vec_id", "score"])

    none = F.lit(None).cast("array<long>")
    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    everything = rows.withColumns({"low": none, "high": none}).unionByName(anchors.withColumn("block", block))
    return everything.repartitionById(blocks, "block").sortWithinPartitions(F.col("low").isNotNull()) \
        .mapInArrow(search, FOUND)


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: int = 256) -> DataFrame:
    """The rows that score highest against an anchor without being too close to one of its positives.

    A score is the inner product of the vectors, each component taken as
    ``floor(scale * x)``; it is exact up to 2^53.  Anchors are the rows whose
    vec_id is divisible by ``anchor_every``, an anchor's positives its
    ``positives`` best rows of the same label.  For each anchor and positive,
    the ``negatives`` best rows of another label are returned whose score is
    between ``least_percent`` and ``most_percent`` of the positive's.  Ties go
    to the smaller vec_id.  Columns: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, an empty vector, or null or
    non-finite components take no part; vectors are compared with those of
    equal length.  Of several rows with one vec_id, the least counts.  An
    anchor without positives or fitting negatives has no rows.
    """
    ws = Workspace(vectors.sparkSession, name="negatives")
    usable = ws.write(finite_vectors(vectors.where("label is not null").withColumn(
        "label", F.col("label").cast("long")), "label"), "vectors")
    size = usable.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_VALUES))
    rows = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anchors = usable.where(F.col("vec_id") % anchor_every == 0)

    def ranked(found: DataFrame, k: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everywhere = anchors.withColumns({"low": F.array(F.lit(-ALL)), "high": F.array(F.lit(ALL))})
    near = ws.write(ranked(_stream_past(rows, blocks, everywhere, scale, positives, True), positives).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("slot", "positive_score"))).alias("near"))
    ranges = anchors.join(scores, "vec_id").withColumns({
        "low": F.expr(f"transform(near, p -> cast(ceil(p.positive_score * {least_percent} / 100bd) as long))"),
        "high": F.expr(f"transform(near, p -> cast(floor(p.positive_score * {most_percent} / 100bd) as long))"),
    }).drop("near")
    far = ranked(_stream_past(rows, blocks, ranges, scale, negatives, False), negatives)
    return far.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
