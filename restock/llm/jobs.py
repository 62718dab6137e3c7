"""Jobs over a folder of Parquet tables: one function of (spark, base_dir) per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import (decontaminate, html_text, mixing, neighbours, packing, pii, quality, repeats, simhash, vector_links,
                         warc)

TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data and revealing terms in every document."""
    return pii.span_digests(table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC records and read them back."""
    return warc.archive_round_trip(table(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as packed token files and read them back."""
    return packing.token_file_digests(table(spark, base_dir, "documents"), tokenizer_path())


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mixing.mix(table(spark, base_dir, "documents")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(table(spark, base_dir, "pages"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.contained_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of each document that repeat an earlier passage."""
    return repeats.repeat_digests(table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest(table(spark, base_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return vector_links.near_duplicates(table(spark, base_dir, "embeddings"))
