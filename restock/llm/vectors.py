"""Vectors as Spark rows and as NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINITE = "embedding is not null and size(embedding) > 0 and forall(embedding, " \
         "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def finite_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows whose id and components are all set and finite.

    One row for each id: exact repeats count once, and of different rows with
    one id the least in column order stays.
    """
    fields = ["embedding", *columns]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), *fields).where("vec_id is not null").where(FINITE)
    return rows.groupBy("vec_id").agg(F.min(F.struct(*fields)).alias("least")).select("vec_id", "least.*")


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and float64 matrix for each vector length in an Arrow list column without nulls."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def units(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    scaled = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny)
