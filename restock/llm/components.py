"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.session import Workspace


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m"))


def connected_components(ws: Workspace, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with its component's smallest node.

    Alternating large-star and small-star steps (Kiveris et al., 2014): each
    step links nodes to the smallest node they know of, until every component
    is a star around its smallest node.  The number of steps grows with the
    logarithm of the longest path.  Each step reduces neighbours to one
    minimum per node before it joins, so a node with very many neighbours is
    an ordinary key, and writes its edges, so a lost executor repeats one
    step.  Returns (node, component); an empty edge table gives an empty one.
    """
    current = ws.write(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links_0")
    before, step = None, 0
    while True:
        step += 1
        both = current.union(current.select("b", "a"))
        large = both.where("b > a").join(_least_neighbour(both).withColumnRenamed("node", "a"), "a") \
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
        # a node that is its neighbourhood's minimum keeps no edge of its own
        large = large.where("a <> b").distinct()
        least = _least_neighbour(large)
        small = large.join(least.withColumnRenamed("node", "a"), "a") \
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = small.union(least.select("node", "m")).where("a <> b").distinct()
        current = ws.write(small, f"links_{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
