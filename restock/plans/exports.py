"""Exchange of the planning tables as headed CSV files.

Planners and spreadsheets read CSV; ``csv_export`` writes the tables of a
folder (inputs and the plan under review) as headed CSV files with
doubled-quote escaping, reads them back with the declared schemas, and
reports per table the rows written, the rows read back and the rows that do
not survive the round trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.session import Workspace
from restock.sources.tables import SCHEMAS, read_csv_table, read_table, write_csv_table

EXPORTED = ["products", "suppliers", "supplier_offers", "demand_history", "quantile_forecasts",
            "weekly_forecast", "planned_orders", "planned_stock"]
#: Groups of rows that are compared by their sums.
ROW_GROUPS = 4_096


def compare_rows(written: DataFrame, read: DataFrame, columns: list[str]) -> tuple[int, int, int]:
    """Rows written, rows read, and written rows (each copy counts) that were not read.

    Rows fall into groups by a hash of their values.  Groups with equal counts
    and equal sums of two hashes hold the same rows; only the rows of other
    groups are shuffled and compared themselves.
    """
    def hashed(rows: DataFrame) -> DataFrame:
        nulls = F.array(*[F.isnull(c) for c in columns])           # as a null leaves a hash unchanged
        hashes = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (0, 1)]
        # without their last 24 bits, the hashes of 8 million rows add up to a long
        return rows.select(*columns, F.pmod(hashes[0], F.lit(ROW_GROUPS)).alias("_group"),
                           *[F.shiftright(h, 24).alias(f"_hash_{seed}") for seed, h in enumerate(hashes)])

    written, read = hashed(written), hashed(read)
    sides = written.select("_group", F.lit(1).alias("w"), F.lit(0).alias("r"), "_hash_0", "_hash_1").unionAll(
        read.select("_group", F.lit(0), F.lit(1), -F.col("_hash_0"), -F.col("_hash_1")))
    groups = sides.groupBy("_group").agg(*[F.sum(c).alias(c) for c in ("w", "r", "_hash_0", "_hash_1")]).collect()
    unequal = [g["_group"] for g in groups if g.w != g.r or g["_hash_0"] or g["_hash_1"]]
    lost = 0
    if unequal:
        kept = F.broadcast(written.sparkSession.createDataFrame([(g,) for g in unequal], "_group bigint"))
        written, read = (rows.join(kept, "_group", "left_semi").select(*columns) for rows in (written, read))
        lost = written.exceptAll(read).count()
    return sum(g.w for g in groups), sum(g.r for g in groups), lost


def csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
               tables: list[str] | None = None) -> DataFrame:
    """Write each table as CSV into a fresh run folder and check the round trip."""
    ws = Workspace(spark, out_dir, "csv-export")
    rows = []
    for table in tables or EXPORTED:
        df = read_table(spark, base_dir, table)
        path = ws.table_path(table)
        write_csv_table(df, path)
        back = read_csv_table(spark, path, table)
        rows.append((table, *compare_rows(df, back, [c.name for c in SCHEMAS[table].fields])))
    return spark.createDataFrame(rows, "table string, n_written bigint, n_read bigint, "
                                       "n_mismatched bigint").withColumn(
        "path", F.concat(F.lit(ws.path + "/"), F.col("table")))
