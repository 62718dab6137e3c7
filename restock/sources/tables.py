"""Typed readers and writers for the planning tables.

Every input is read with a declared schema, so a file whose columns drift
fails at the boundary instead of deep inside a job.  Only the columns a job
selects are read: Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", _S), ("name", _S), ("category", _S), ("unit_value", _D),
        ("holding_cost", _D), ("stockout_penalty", _D), ("unit_volume", _D),
        ("initial_stock", _L), ("lead_time_weeks", _I)),
    "suppliers": _schema(
        ("supplier_id", _S), ("name", _S), ("fixed_cost", _D),
        ("min_order_euros", _D), ("base_lead_time", _I)),
    "supplier_offers": _schema(
        ("product_id", _S), ("supplier_id", _S), ("buy_cost", _D),
        ("var_logistics_cost", _D), ("moq", _L), ("lead_time_weeks", _I),
        ("quoted_at", T.TimestampType())),
    "demand_history": _schema(
        ("date", T.DateType()), ("product_id", _S), ("location_id", _L),
        ("demand", _L), ("recorded_at", T.TimestampType())),
    "quantile_forecasts": _schema(
        ("product_id", _S), ("date", T.DateType()), ("q10", _D), ("q50", _D), ("q90", _D)),
    "weekly_forecast": _schema(
        ("product_id", _S), ("period_t", _I), ("demand_hat", _D), ("sigma", _D),
        ("safety_stock", _D)),
    "planned_orders": _schema(
        ("product_id", _S), ("supplier_id", _S), ("period_t", _I), ("units", _D),
        ("buy_cost_per_unit", _D), ("var_cost_per_unit", _D), ("order_cost", _D)),
    "planned_stock": _schema(
        ("product_id", _S), ("period_t", _I), ("ending_stock", _D), ("stockout", _D)),
}


def table_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read ``<base_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base_dir, table))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, table: str) -> DataFrame:
        if table in SCHEMAS:
            return read_table(self.spark, self.base_dir, table)
        raise AttributeError(table)


def read_csv_table(spark: SparkSession, path: str, table: str, optional: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV file (or folder of them) as one of the tables.

    Columns are found by their header in any order and letter case, and cast
    to their declared types; a value that does not fit its type, or a missing
    column that is not ``optional``, is an error.  Whole numbers may be
    written with decimals (``12.0``), as tools without nullable integers do.
    An empty field is null.  Values may hold line breaks, and quotes inside
    them are escaped by doubling, as spreadsheet tools write them.  Such a
    file cannot be split, so write large tables as many files.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    headers = {name.strip().lower(): name for name in raw.columns}
    missing = [f.name for f in SCHEMAS[table].fields if f.name not in headers and f.name not in optional]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def typed(field: T.StructField) -> Column:
        value = F.nullif(F.col(f"`{headers[field.name]}`"), F.lit(""))
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            value = value.cast("decimal(38,6)")
        return value.cast(field.dataType).alias(field.name)

    return raw.select(*(typed(f) for f in SCHEMAS[table].fields if f.name in headers))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a headed CSV with doubled-quote escaping; refuses to overwrite.

    Blanks at either end of a value are kept (Spark's CSV writer trims them
    by default), so a read-back returns the values as they were.
    """
    (df.write.mode("errorifexists")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
     .csv(path))
