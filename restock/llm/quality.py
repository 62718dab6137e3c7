"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's own features and those of its neighbours
give its score, and a coupling parameter rewards equal labels of adjacent
lines.  Forward-backward passes give each line's marginal probability of being
good; their mean, weighted by line length, is the document's quality.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many labelled documents are used for training.
TRAINING_DOCUMENTS = 4_000
THRESHOLD = 0.3

_ODD = re.compile(r"[^\w\s.,;:'\"()?-]")


def line_features(line: str) -> tuple[float, ...]:
    """Shape of one line; all values lie between 0 and about 1."""
    words = line.split()
    n = len(words)
    if not n:
        return (1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    chars = len(line)
    return (1.0,
            min(1.0, n / 40),
            sum(map(str.isupper, words)) / n,
            min(1.0, len(_ODD.findall(line)) / n),
            1.0 - len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            min(2.0, chars / n / 8),
            sum(map(str.isalpha, words)) / n,
            float(line.rstrip()[-1:] in ".!?"))


FEATURES = 9


def _table(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with their neighbours', line lengths, and each text's first line."""
    rows, lengths, starts = [], [], [0]
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip()] or [""]
        rows += map(line_features, lines)
        lengths += map(len, lines)
        starts.append(len(rows))
    own = np.array(rows or np.zeros((0, FEATURES))).reshape(-1, FEATURES)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    starts = np.array(starts)
    before[starts[:-1]] = 0
    after[starts[1:] - 1] = 0
    return np.hstack([own, before, after]), np.maximum(1, np.array(lengths, float)), starts


def _messages(score: np.ndarray, coupling: float, starts: np.ndarray, backward: bool) -> np.ndarray:
    """Log-odds that each line receives from the lines before it (after it if ``backward``)."""
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    first = (starts[1:] - 1 if backward else starts[:-1])[order]
    active, step = sizes[order], -1 if backward else 1
    out = np.zeros(len(score))
    for t in range(1, int(active[0]) if len(active) else 0):
        at = first[:np.searchsorted(-active, -t)] + step * t
        u = score[at - step] + out[at - step]
        out[at] = np.logaddexp(u + coupling, 0) - np.logaddexp(u, coupling)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LineModel:
    """Weights of the field, and the line that maps mean marginals to a score."""

    weights: np.ndarray
    coupling: float
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        s = x @ self.weights
        return _sigmoid(s + _messages(s, self.coupling, starts, False) + _messages(s, self.coupling, starts, True))

    def quality(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean marginal per text."""
        x, lengths, starts = _table(texts)
        if not texts:
            return np.zeros(0)
        good = self.marginals(x, starts) * lengths
        return np.add.reduceat(good, starts[:-1]) / np.add.reduceat(lengths, starts[:-1])

    def score(self, texts: list[str]) -> np.ndarray:
        return _sigmoid(self.slope * self.quality(texts) + self.shift)


def _ascend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Adam on a concave objective."""
    at, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(at)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        at = at + rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return at


def fit(texts: list[str], labels: np.ndarray, rounds: int = 3, steps: int = 120) -> LineModel:
    """Train on document labels.

    Lines start with their document's label.  A bad document may hold good
    lines, so after each round its lines that the field finds good become
    good, except for the worst one.  Classes count equally.  Last, a logistic
    curve is fitted that maps a document's quality to the probability of
    label 1.
    """
    x, lengths, starts = _table(texts)
    labels = np.asarray(labels, float)
    doc = np.repeat(np.arange(len(texts)), np.diff(starts))
    target = labels[doc]
    linked = np.flatnonzero(doc[1:] == doc[:-1])
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weight = (share / np.diff(starts))[doc]
    model = LineModel(np.zeros(x.shape[1]), 0.0)

    def gradient(at: np.ndarray) -> np.ndarray:
        w, c = at[:-1], at[-1]
        s = x @ w
        left, right = _messages(s, c, starts, False), _messages(s, c, starts, True)
        a, b = (s + left)[linked], (s + right)[linked + 1]
        both = np.logaddexp(a + b, 0) + c
        agree = np.exp(both - np.logaddexp(both, np.logaddexp(a, b)))
        seen = target[linked] == target[linked + 1]
        own = x.T @ (weight * (target - _sigmoid(s + left + right)))
        return np.append(own - 1e-4 * w, (weight[linked] * (seen - agree)).sum() - 1e-4 * c)

    for _ in range(rounds):
        found = _ascend(gradient, x.shape[1] + 1, steps, 0.2)
        model = LineModel(found[:-1], float(found[-1]))
        p = model.marginals(x, starts)
        worst = np.minimum.reduceat(p, starts[:-1])[doc]
        target = np.where(labels[doc] == 1, 1.0, ((p > 0.5) & (p > worst)).astype(float))
    q = np.add.reduceat(model.marginals(x, starts) * lengths, starts[:-1]) / np.add.reduceat(lengths, starts[:-1])
    curve = np.column_stack([q, np.ones(len(q))])
    model.slope, model.shift = map(float, _ascend(
        lambda at: curve.T @ (labels - _sigmoid(curve @ at)) / len(q) - 1e-4 * at, 2, 600, 0.1))
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one fifth, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit on up to ``limit`` labelled documents that are not held out, drawn by a hash of their ids.

    Rows without id or quality label are left out, and null texts are empty.
    With no labelled document at all, every document scores one half.
    """
    drawn = labels.where("doc_id is not null and quality is not null").where(~held_out()).select(
        F.col("doc_id").alias("id"), "quality").orderBy(F.xxhash64("id"), "id", "quality").limit(limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("id")).select(
        "id", F.coalesce("text", F.lit("")).alias("text"), "quality").toArrow().sort_by("id")
    if not rows.num_rows:
        return LineModel(np.zeros(3 * FEATURES), 0.0, 0.0)
    return fit(rows["text"].to_pylist(), rows["quality"].to_numpy())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with its score (0 to 1).

    Scores depend on the text alone.  Null and empty texts count as one empty line.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                texts = [t or "" for t in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(model.score(texts), pa.float64())], ["doc", "score"])

    held = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    schema = f"doc {held.schema['doc'].dataType.simpleString()}, score double"
    return held.mapInArrow(score, schema)


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted (1 if score >= ``threshold``) for every document."""
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select(F.col("doc.doc_id").alias("doc_id"), held_out("doc.doc_id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those scored below ``threshold``; columns unchanged."""
    return score_documents(docs, train(docs, labels)).where(F.col("score") >= threshold).select("doc.*")
