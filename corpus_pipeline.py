"""Corpus preparation in five stages, from raw documents to packed token files.

Each stage takes (spark, docs, base_dir) and returns what it keeps; ``run``
writes every stage as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.llm import decontaminate, mixing, packing, quality, simhash
from restock.llm.jobs import table, tokenizer_path
from restock.session import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_contaminated(docs, table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packed token files of the mix; returns what each document's part of them holds."""
    return packing.token_file_digests(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of ``base_dir``."""
    ws = Workspace(spark, name="corpus")
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = ws.write(stage(spark, docs, base_dir), name)
    return docs
