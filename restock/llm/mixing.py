"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.session import Workspace

#: Relative weights, dealt to the sources in code-point order (null last), repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is read at most this many times.
MAX_EPOCHS = 3.0
#: Parts of a source's documents of one size that are counted apart; hashed, so that a hot size is spread over them.
PARTS = 4_096


def water_fill(caps: list[float], weights: list[float], total: float) -> list[float]:
    """Share ``total`` by weight, no share above its cap.

    Shares above their cap are clamped to it and the excess is shared again
    among the others by weight, until none is above.  When the caps sum to
    less than ``total``, every source gets its cap.
    """
    share = [0.0] * len(caps)
    free = [i for i, cap in enumerate(caps) if cap > 0 and weights[i] > 0]
    while free:
        level = total / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * level >= caps[i]]
        for i in full or free:
            share[i] = caps[i] if full else weights[i] * level
        total -= sum(caps[i] for i in full)
        free = [i for i in free if i not in full] if full else []
    return share


def fill(sizes: list[int], counts: list[int], rest: float, draw: random.Random) -> list[int]:
    """How many documents of each size to take, so that their words add up to ``rest``.

    ``sizes`` descend.  Every size gives its share, rounded up or down by
    ``draw``, but never more than ``rest`` still allows nor less than the
    smaller documents need as help; what it misses is passed on to them.
    """
    left = sum(s * n for s, n in zip(sizes, counts))
    taken = []
    for size, n in zip(sizes, counts):
        share = rest / left if left else 0.0
        left -= size * n
        k = math.floor(share * n + draw.random())
        if size:
            most, least = math.floor(rest / size), math.ceil((rest - left) / size)
            if least > most:  # no number fits: the nearer one
                k = most if rest - left - most * size <= least * size - rest else least
            else:
                k = min(max(k, least), most)
        taken.append(min(max(k, 0), n))
        rest -= size * taken[-1]
    return taken


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS,
        seed: int = 7) -> DataFrame:
    """Decide how often each document is taken, so that sources meet their targets.

    A document's size is its number of words (runs without ASCII white space;
    null: 0).  The mix holds as many words as all documents do.  A source
    whose target is 2.3 times its size is taken whole twice, and 0.3 of its
    words once more: ``fill`` says how many documents of each size, longest
    first, so that short ones make up for what long ones miss; which ones is
    drawn from ``seed`` and their ids.  No task holds a whole source: one
    sees how many documents of each size it has, and documents are ordered
    only inside hashed parts of a size.

    Returns every row of ``docs`` as struct ``doc`` with size, source_size,
    target (its source's) and copies.  Null sources form one source; rows
    without doc_id take part; among rows that are equal in doc_id and size it
    does not matter which is taken.  The driver holds one total per source,
    never a document.
    """
    ws = Workspace(docs.sparkSession, name="mix")
    words = F.coalesce(F.regexp_count("doc.text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.struct("*").alias("doc")).select("doc", words.alias("size")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc.doc_id", "size")).withColumn(
        "part", F.shiftrightunsigned("draw", 52).cast("int"))
    parts = ws.write(sized.groupBy(F.col("doc.source").alias("source"), "size", "part").agg(
        F.count("*").alias("n")), "parts")

    totals = parts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("n")).orderBy(
        F.col("source").asc_nulls_last()).collect()
    targets = water_fill([r.n * max_epochs for r in totals],
                         [weights[i % len(weights)] for i in range(len(totals))],
                         float(sum(r.n for r in totals)))
    plan = []
    for row, target in zip(totals, targets):
        ratio = min(max_epochs, target / row.n) if row.n else 0.0
        plan.append((row.source, int(row.n), float(target), int(ratio), (ratio - int(ratio)) * row.n))
    shares = docs.sparkSession.createDataFrame(
        plan, "source string, source_size long, target double, whole int, rest double")

    def choose(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("size", ascending=False)
        source, rest = table["source"].iloc[0], float(table["rest"].iloc[0])
        return table[["source", "size"]].assign(again=fill(
            table["size"].tolist(), table["n"].tolist(), rest, random.Random(f"{seed} {source}")))

    same_source = F.expr("p.source <=> s.source")
    again = ws.write(parts.groupBy("source", "size").agg(F.sum("n").alias("n")).alias("p").join(
        F.broadcast(shares.alias("s")), same_source).select("p.source", "size", "n", "rest").groupBy(
        "source").applyInPandas(choose, "source string, size long, again long"), "again")

    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).alias("p").join(
        again.alias("a"), F.expr("p.source <=> a.source and p.size = a.size")).join(
        F.broadcast(shares.alias("s")), same_source).select(
        F.expr("struct(p.source, p.size, part)").alias("key"), "start", "again", "source_size", "target", "whole")
    ordered = Window.partitionBy("key").orderBy("draw", "doc.doc_id")
    placed = sized.withColumn("key", F.expr("struct(doc.source, size, part)")).withColumn(
        "inside", F.row_number().over(ordered))
    once_more = F.expr("start + inside <= again").cast("int")
    return placed.join(starts, "key").select(
        "doc", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    return mix(docs, **options).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
