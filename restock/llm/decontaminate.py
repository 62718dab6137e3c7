"""Benchmark decontamination by size-partitioned MinHash containment search.

A benchmark item is contained in a document when at least ``threshold`` of
the item's distinct word shingles occur in it.  Items are partitioned by size;
each partition keeps as many smallest shingle hashes per item (its MinHash
sketch) as guarantee that a document at the threshold holds at least one of
them.  Looking the documents' shingles up in the sketches gives the candidate
pairs, however long the document is; the pairs are then verified exactly.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.session import Workspace

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and case do not hide a copy."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _shingles(width: int, make: str) -> Column:
    """``make``: SQL over ``words`` and ``i``, the shingle's first word."""
    return F.expr(f"case when size(words) >= {width} then "
                  f"transform(sequence(0, size(words) - {width}), i -> {make}) end")


def _hashes(width: int) -> Column:
    return _shingles(width, "xxhash64(" + ", ".join(f"words[i + {k}]" for k in range(width)) + ")")


def _texts(width: int) -> Column:
    return _shingles(width, f"concat_ws(' ', slice(words, i + 1, {width}))")


def sketches(items: DataFrame, threshold: float) -> DataFrame:
    """(item, hash): per item the smallest hashes that its size partition keeps.

    An item of n distinct shingles that is contained at ``threshold`` misses
    at most (1 - threshold) n of them, so one hash more than that, taken for
    the upper bound of the item's size partition (powers of two), cannot all
    be missing.
    """
    ranked = items.select("item", F.explode(F.array_distinct("hashes")).alias("hash")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy("hash"))).withColumn(
        "n", F.count("*").over(Window.partitionBy("item")))
    upper = F.pow(F.lit(2.0), F.ceil(F.log2("n")))
    return ranked.where(F.col("rank") <= F.floor(upper * (1 - threshold)) + 1).select("item", "hash")


def contained_items(docs: DataFrame, benchmark: DataFrame, width: int = SHINGLE_WORDS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """Benchmark items that documents contain: doc_id, item_id, containment (threshold to 1).

    One row per pair.  Items of fewer than ``width`` words (null and empty
    ones too) have no shingle and are never reported, nor are rows without
    doc_id.  When an item_id or doc_id repeats with other text, the best
    containment counts.  Other columns are ignored; empty tables give an
    empty result.  The sketches are broadcast only if their written size is
    below Spark's threshold; otherwise Spark joins by shuffling.
    """
    ws = Workspace(docs.sparkSession, name="decontaminate")
    items = ws.write(
        benchmark.select("item_id", _words("text").alias("words"))
        .select("item_id", _hashes(width).alias("hashes"), F.array_distinct(_texts(width)).alias("shingles"))
        .where("hashes is not null").withColumn("item", F.xxhash64("item_id", "shingles"))
        .dropDuplicates(["item"]), "items")
    sketch = ws.write(sketches(items, threshold), "sketches")

    found = docs.where("doc_id is not null").select("doc_id", _words("text").alias("words")).select(
        "doc_id", F.explode(_hashes(width)).alias("hash"))
    candidates = ws.write(found.join(sketch, "hash").select("doc_id", "item").distinct(), "candidates")

    # candidates grow with the documents, so they are merged and never broadcast
    per_doc = candidates.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("item").alias("item_list")).hint("merge")
    held = docs.select("doc_id", "text").join(per_doc, F.col("doc_id") == F.col("id")).select(
        "doc_id", "item_list", _words("text").alias("words")).select(
        "doc_id", "item_list", _texts(width).alias("found")).select(
        "doc_id", F.explode("item_list").alias("item"), "found")
    shared = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return (held.join(items.select("item", "item_id", "shingles"), "item")
            .select("doc_id", "item_id", shared.alias("containment"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns unchanged."""
    leaked = contained_items(docs, benchmark, **options).select(F.col("doc_id").alias("__leaked_id")).distinct()
    return docs.select(F.struct("*").alias("__row")).join(
        leaked, F.col("__row.doc_id") == F.col("__leaked_id"), "left_anti").select("__row.*")
