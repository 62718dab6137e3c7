"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def rows_equal(a: list, b: list, rel: float = 1e-6, abs_tol: float = 1e-6) -> str | None:
    """None when the two row lists hold the same multiset of rows, else a message."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} != {len(b)}"
    sa = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    sb = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb):
            return f"widths differ: {ra} vs {rb}"
        for va, vb in zip(ra, rb):
            if va is None or vb is None:
                if va is not vb and not (va is None and vb is None):
                    return f"null mismatch: {ra} vs {rb}"
            elif isinstance(va, float) or isinstance(vb, float):
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol):
                    return f"values differ: {ra} vs {rb}"
            elif va != vb:
                return f"values differ: {ra} vs {rb}"
    return None


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, **tol) -> str | None:
    cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(sql)
    if list(rel.columns) != cols:
        return f"columns differ: {cols} vs {rel.columns}"
    want = [tuple(r) for r in rel.fetchall()]
    return rows_equal(got, want, **tol)
