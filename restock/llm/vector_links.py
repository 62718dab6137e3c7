"""Near-duplicate vectors by neighbour-graph descent.

Each row keeps a list of its nearest rows found so far.  Lists start from rows
that fall next to each other in random orders, and improve by comparing the
neighbours of a row with one another (NN-descent; Dong et al., 2011).  A list
that is full of links doubles its room.  A sample of rows compared with all
rows audits how many links join rows of one component; new random orders are
added until nearly all do.

The lists decide which rows belong together.  Links are then counted inside
each component, tile against tile, so a row may have more links than any list
could hold.  Tiles whose rows are all close together, such as copies, are
counted by their centres and spreads without comparing their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.llm.batches import whole_groups
from restock.llm.components import connected_components
from restock.llm.vectors import finite_vectors, matrices, units
from restock.session import Workspace

#: Random orders added in each round, and rows compared at once in an order.
ORDERS = 8
LEAF = 512
#: Room of a neighbour list, and the cosine below which a row is no neighbour.
ROOM = 8
REACH = 0.6
#: A round of descent ends when its links grow by less than this share.
GROWTH = 0.001
#: Rows in the audit, and the share of their links that must lie inside components.
AUDITED = 1024
RECALL = 0.99
TILE = 2048
#: Room for rounding, in radians, where centres and spreads decide for all rows.
MARGIN = 1e-6
SEED = 29

PAIRS = "node long, other long, cosine double"


def compare(ids: np.ndarray, directions: np.ndarray, threshold: float, room: int) -> pa.RecordBatch:
    """Compare rows with one another.

    Returns pairs (node, other, cosine): the ``room`` nearest neighbours of
    every row, and, with a null cosine, for every linked row the smallest row
    that it reaches by links.
    """
    cosines = directions @ directions.T
    np.fill_diagonal(cosines, -1)
    near = np.argsort(-cosines, axis=1)[:, :room]
    node, column = np.nonzero(np.take_along_axis(cosines, near, axis=1) >= REACH)
    other = near[node, column]
    linked = np.flatnonzero((cosines >= threshold).any(axis=1))
    links, least = cosines[np.ix_(linked, linked)] >= threshold, ids[linked]
    while len(linked):
        reached = np.minimum(least, np.where(links, least, np.iinfo(np.int64).max).min(axis=1))
        if (reached == least).all():
            break
        least = reached
    return pa.record_batch([
        np.concatenate([ids[node], ids[linked]]), np.concatenate([ids[other], least]),
        pa.array(np.concatenate([cosines[node, other], np.zeros(len(linked))]),
                 mask=np.arange(len(node) + len(linked)) >= len(node))], ["node", "other", "cosine"])


def _neighbours_in_order(vectors: DataFrame, seed: int, threshold: float) -> DataFrame:
    """Pairs found among rows that are next to each other in random orders.

    An order sorts rows by the signs of random projections, so close rows tend
    to be close in it; equal codes are in random order.
    """

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, ORDERS), np.int64)
            for at, matrix in matrices(batch.column("embedding")):
                axes = np.random.default_rng([SEED, seed]).standard_normal((matrix.shape[1], ORDERS * 32))
                signs = (matrix @ axes > 0).reshape(len(at), ORDERS, 32)
                out[at] = signs @ (1 << np.arange(31, -1, -1, dtype=np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, out.size + 1, ORDERS, dtype=np.int32), out.ravel())
            yield pa.record_batch([batch.column("vec_id"), batch.column("embedding"), lists],
                                  ["vec_id", "embedding", "codes"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, order = (batch.column(c).to_numpy() for c in ("vec_id", "order"))
            for at, matrix in matrices(batch.column("embedding")):
                for own in np.split(at, np.flatnonzero(np.diff(order[at])) + 1):
                    directions = units(matrix[np.searchsorted(at, own)])
                    for part in np.array_split(np.arange(len(own)), math.ceil(len(own) / LEAF)):
                        yield compare(ids[own[part]], directions[part], threshold, ROOM)

    kind = vectors.schema["embedding"].dataType.simpleString()
    coded = vectors.select("vec_id", "embedding").mapInArrow(
        codes, f"vec_id long, embedding {kind}, codes array<long>").select(
        "vec_id", "embedding", F.posexplode("codes").alias("order", "code"))
    place = ["order", F.size("embedding"), "code", F.xxhash64("vec_id", "order")]
    return coded.repartitionByRange(*place).sortWithinPartitions(*place).drop("code").mapInArrow(leaves, PAIRS)


def _lists(pairs: DataFrame, threshold: float, room: int) -> DataFrame:
    """The nearest neighbours of every node: ``ROOM`` of them, or up to ``room`` where they are all links."""
    known = pairs.where("cosine is not null")
    both = known.union(known.select("other", "node", "cosine")).groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"))
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "other"))
    return both.withColumn("place", place).where(F.col("place") <= room).where(
        (F.col("place") <= ROOM) | (F.col("cosine") >= threshold)).drop("place")


def _neighbours_of_neighbours(vectors: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Pairs found by comparing the neighbours of every node with one another."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            nodes, ids = table.column("node").to_numpy(), table.column("vec_id").to_numpy()
            for at, matrix in matrices(table.column("embedding").combine_chunks()):
                directions = units(matrix)
                for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(nodes[at])) + 1):
                    if len(own) > 1:
                        yield compare(ids[at[own]], directions[own], threshold, ROOM)

    return lists.select("node", F.col("other").alias("vec_id")).join(vectors, "vec_id").select(
        "node", "vec_id", "embedding").repartition("node").sortWithinPartitions("node").mapInArrow(search, PAIRS)


def _components(vectors: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``embedding`` and ``component`` of all rows that have links."""
    spark, joined = vectors.sparkSession, None
    pairs = spark.createDataFrame([], PAIRS)
    for seed in range(1 << 30):
        ws = Workspace(spark, name="graph")
        pairs = ws.write(pairs.union(_neighbours_in_order(vectors, seed, threshold)), "pairs")
        links, before, room = 0, -1, ROOM
        while links > before * (1 + GROWTH):
            lists = ws.write(_lists(pairs, threshold, room), f"lists_{room}")
            before, links = links, lists.where(F.col("cosine") >= threshold).groupBy("node").agg(
                F.least(F.count("*"), F.lit(ROOM)).alias("n")).agg(F.sum("n")).first()[0] or 0
            if not links:
                break
            pairs = ws.write(lists.union(pairs.where("cosine is null")).union(
                _neighbours_of_neighbours(vectors, lists, threshold)), f"pairs_{room}")
            room *= 2
        labels = connected_components(ws, pairs.where("cosine is null").select(
            F.col("node").alias("a"), F.col("other").alias("b")))
        joined = ws.write(vectors.join(labels.withColumnRenamed("node", "vec_id"), "vec_id", "left"), "labelled")
        if _audit(joined, seed, threshold) >= RECALL:
            return joined.where("component is not null")


def _audit(labelled: DataFrame, seed: int, threshold: float) -> float:
    """Share of sampled rows with links whose links all lie in their component, by comparing them with all rows."""
    sample = labelled.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(AUDITED).collect()
    by_length = {}
    for row in sample:
        by_length.setdefault(len(row.embedding), []).append((row.vec_id, row.component, row.embedding))
    sampled = {n: (np.array([r[0] for r in rows]), np.array([-1 if r[1] is None else r[1] for r in rows]),
                   units(np.array([r[2] for r in rows], float))) for n, rows in by_length.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            components = batch.column("component").fill_null(-1).to_numpy()
            for at, matrix in matrices(batch.column("embedding")):
                if matrix.shape[1] not in sampled:
                    continue
                own_ids, own, directions = sampled[matrix.shape[1]]
                link = (directions @ units(matrix).T >= threshold) & (own_ids[:, None] != ids[at])
                inside = (own[:, None] == components[at]) & (own[:, None] >= 0)
                some = np.flatnonzero(link.any(axis=1))
                yield pa.record_batch([own_ids[some], (link & ~inside).any(axis=1)[some]], ["vec_id", "missed"])

    rows = labelled.select("vec_id", "component", "embedding").mapInArrow(search, "vec_id long, missed boolean")
    found = rows.groupBy("vec_id").agg(F.max("missed").alias("missed")).agg(
        F.count("*"), F.count_if(~F.col("missed"))).first()
    return found[1] / found[0] if found[0] else 1.0


def _tiles(members: DataFrame) -> DataFrame:
    """Rows of each component gathered into tiles, with the tile's centre and its spread around it (radians)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["component", "tile", "rows"]).to_pylist():
                ids = [r["vec_id"] for r in row["rows"]]
                directions = units(np.array([r["embedding"] for r in row["rows"]], float))
                centre = units(directions.mean(axis=0, keepdims=True))[0]
                spread = float(np.arccos(np.clip(directions @ centre, -1, 1)).max())
                yield pa.record_batch([[row["component"]], [row["tile"]], [ids], [directions.ravel()], [centre], [spread]],
                                      ["component", "tile", "ids", "directions", "centre", "spread"])

    return members.groupBy("component", "tile").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("rows")).mapInArrow(
        gather, "component long, tile long, ids array<long>, directions array<double>, centre array<double>, spread double")


def _count_links(spark: SparkSession, labelled: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``component`` and number of links of every row, from all rows of its component."""
    ws = Workspace(spark, name="tiles")
    sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
    members = ws.write(labelled.join(sizes, "component").withColumn(
        "tile", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / TILE))).drop("size"), "members")
    tiles = ws.write(_tiles(members), "tiles")
    outline = tiles.select("component", "tile", "centre", "spread", F.size("ids").alias("n"))
    other = outline.toDF("component", "other", "other_centre", "other_spread", "other_n")
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.expr(
        "aggregate(zip_with(centre, other_centre, (x, y) -> x * y), 0d, (total, x) -> total + x)"))))
    spread, limit = F.col("spread") + F.col("other_spread"), math.acos(threshold)
    pairs = ws.write(outline.join(other, "component").select(
        "component", "tile", "other", "other_n", (apart + spread <= limit - MARGIN).alias("linked"),
        (apart - spread > limit + MARGIN).alias("unlinked")).where("not unlinked"), "tile_pairs")
    sure = pairs.where("linked").groupBy("component", "tile").agg(F.sum("other_n").alias("sure"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                ids, own, others = (batch.column(c)[r].values.to_numpy() for c in ("ids", "directions", "others"))
                own = own.reshape(len(ids), -1)
                links = (own @ others.reshape(-1, own.shape[1]).T >= threshold).sum(axis=1)
                yield pa.record_batch([ids, links], ["vec_id", "links"])

    unsure = pairs.where("not linked").select("component", "tile", "other").join(
        tiles.select("component", "tile", "ids", "directions"), ["component", "tile"]).join(
        tiles.select("component", F.col("tile").alias("other"), F.col("directions").alias("others")),
        ["component", "other"])
    compared = unsure.select("ids", "directions", "others").mapInArrow(count, "vec_id long, links long").groupBy(
        "vec_id").agg(F.sum("links").alias("links"))
    return members.select("vec_id", "component", "tile").join(sure, ["component", "tile"], "left").join(
        compared, "vec_id", "left").select(
        "vec_id", "component", (F.coalesce("sure", F.lit(0)) + F.coalesce("links", F.lit(0)) - 1).alias("n_links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id, kept.

    Rows link whose cosine is at least ``threshold``.  ``n_links`` counts the
    other rows that a row links with, ``component_id`` is the smallest vec_id
    that it reaches by links, itself included, and ``kept`` marks that row.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; vectors are compared with those of equal length.  Rows
    without a vec_id are left out.  A vec_id gives one row; of different
    vectors with one vec_id the least counts.
    """
    spark = vectors.sparkSession
    ws = Workspace(spark, name="vectors")
    usable = ws.write(finite_vectors(vectors).where("exists(embedding, x -> x <> 0)"), "vectors")
    counted = _count_links(spark, _components(usable, threshold), threshold)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id is not null").distinct().join(
        counted, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
