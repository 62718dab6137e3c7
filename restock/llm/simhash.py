"""SimHash near-duplicate detection by tiled exact comparison.

Every text gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are sorted by their population counts and packed into tiles of
bounded size.  Two fingerprints within ``radius`` bits also differ by at most
``radius`` in population count, overall and summed over the four 16-bit
quarters, so a pair of tiles whose ranges lie further apart is skipped; every
other pair is compared exactly with exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected_components
from restock.session import Workspace

HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4
#: Fingerprints per tile: 128 kB, so that a pair of tiles stays in a core's cache.
TILE = 16_384
#: Pairs of fingerprints that are compared at once.
COMPARED_AT_ONCE = 2 ** 18


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space.  Fewer
    words than ``width`` form one shingle; no words (or null) give zero.
    """
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    line, ends = b" ".join(words), ends - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in
                       zip(starts, ends[width - 1:].tolist())] or [digest(line, HASH_SEED)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; ``fp`` holds the 64 bits as a long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, fp long")


def _tiles(ws: Workspace, fps: DataFrame, tile: int) -> DataFrame:
    """Pack distinct fingerprints, sorted by quarter population counts, into tiles
    with the lowest and highest count of each quarter.

    Every task packs what it sorted; neighbouring packs are then joined up to
    the size of a tile, so that the number of tiles follows the data and not the
    number of tasks.  A tile holds fewer than two packs of full size.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fp", 16 * q).bitwiseAND(F.lit(0xFFFF)))
                for q in range(4)]
    order = quarters[0].cast("long")
    for q in quarters[1:]:
        order = order * 17 + q

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def order_of(counts: np.ndarray) -> int:
            return int(np.polyval(counts.astype(np.int64), 17))

        def out(values: np.ndarray) -> pa.RecordBatch:
            counts = np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int32)
            return pa.record_batch(
                [pa.array([order_of(counts[0])]), pa.array([int(values[0])]), pa.array([len(values)]),
                 pa.array([counts.min(0).tolist()], pa.list_(pa.int32())),
                 pa.array([counts.max(0).tolist()], pa.list_(pa.int32())), pa.array([values.tobytes()])],
                ["o", "first", "n", "low", "high", "packed"])

        for batch in batches:
            held.append(batch.column(0).to_numpy())
            size += len(held[-1])
            while size >= tile:
                values = np.concatenate(held)
                yield out(values[:tile])
                held, size = [values[tile:]], size - tile
        if size:
            yield out(np.concatenate(held))

    packs = ws.write(
        fps.withColumn("o", order).repartitionByRange("o", "fp").sortWithinPartitions("o", "fp").select("fp")
        .mapInArrow(pack, "o long, first long, n long, low array<int>, high array<int>, packed binary"), "packs")
    # one small row per pack: its tile is the number of fingerprints before it over the size of a tile
    placed = packs.selectExpr(
        "first", f"(sum(n) over (order by o, first) - n) div {int(tile)} as tile")
    extremes = [F.array(*[f(F.col(c)[q]) for q in range(4)]).alias(c) for f, c in ((F.min, "low"), (F.max, "high"))]
    return packs.join(placed, "first").groupBy("tile").agg(*extremes, F.expr("listagg(packed)").alias("packed"))


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect all fingerprints within ``radius`` bits between two tiles.

    Returns a spanning forest instead of all pairs, so a dense group of n
    fingerprints costs n - 1 links and not n squared.
    """
    both = np.concatenate([left, right])
    bits = right.view(np.uint64)
    label = np.arange(len(both))
    a, b = [], []
    rows = max(1, COMPARED_AT_ONCE // max(1, len(right)))
    for start in range(0, len(left), rows):
        close = np.bitwise_count(left.view(np.uint64)[start:start + rows, None] ^ bits) <= radius
        for k in np.flatnonzero(close.any(axis=1)):
            i = start + k
            near = np.flatnonzero(close[k]) + len(left)
            near = near[label[near] != label[i]]
            while len(near):
                j = near[0]
                a.append(int(both[i]))
                b.append(int(both[j]))
                label[label == label[j]] = label[i]
                near = near[label[near] != label[i]]
    return a, b


def fingerprint_links(ws: Workspace, fps: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits."""
    tiles = ws.write(_tiles(ws, fps, tile), "tiles")
    bounds = tiles.select("tile", "low", "high").withColumn("n", F.lit(1))
    # each tile meets itself and every later one: listed by number, joined on it
    numbered = ws.write(bounds.selectExpr(
        "row_number() over (order by tile) as i", "tile", "low", "high"), "tile_numbers")
    count = numbered.count()
    apart = "aggregate(sequence(0, 3), 0, (s, q) -> s + greatest(0, y.low[q] - x.high[q], x.low[q] - y.high[q]))"
    pairs = (numbered.withColumn("j", F.explode(F.sequence("i", F.lit(count)))).alias("x")
             .join(numbered.alias("y"), F.expr("x.j = y.i"))
             .where(F.expr(f"{apart} <= {int(radius)}"))
             .selectExpr("x.tile as left_tile", "y.tile as right_tile"))
    packed = tiles.select("tile", "packed")
    work = (pairs.join(packed.selectExpr("tile as left_tile", "packed as left_packed"), "left_tile")
            .join(packed.selectExpr("tile as right_tile", "packed as right_packed"), "right_tile")
            .select("left_packed", "right_packed"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                a, b = spanning_links(np.frombuffer(left.as_py(), np.int64),
                                      np.frombuffer(right.as_py(), np.int64), radius)
                yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return work.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked within ``radius`` bits.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hex digits)
    and component_id, the smallest doc_id that can be reached over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    A row without doc_id gets its group's id but never names a group (null if
    no member has an id).  Repeated rows are returned as often as they occur;
    other columns are ignored; an empty table gives an empty result.
    """
    ws = Workspace(docs.sparkSession, name="simhash")
    prints = ws.write(fingerprints(docs, width), "fingerprints")
    distinct = ws.write(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    links = ws.write(fingerprint_links(ws, distinct.select("fp"), radius), "links")
    label = connected_components(ws, links)
    named = distinct.join(label, distinct.fp == label.node, "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = ws.write(named.join(least, "component").select("fp", "component_id"), "groups")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest doc_id.

    Rows without doc_id cannot be told apart and stay; of rows that repeat a
    doc_id, one stays.
    """
    keep = near_duplicates(docs, width, radius).where("doc_id = component_id").select(
        F.col("doc_id").alias("__kept_id")).distinct()
    whole = docs.select(F.struct("*").alias("__row"))
    chosen = whole.join(keep, F.col("__row.doc_id") == F.col("__kept_id"))
    once = chosen.selectExpr(
        "__row", "row_number() over (partition by __kept_id order by __kept_id) as __copy").where("__copy = 1")
    return once.select("__row").union(whole.where("__row.doc_id is null")).select("__row.*")
