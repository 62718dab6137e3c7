"""Master data derived from the cleaned inputs: average demand, warehouse
capacity, dataset sizes, products too short to forecast, and the load-quality
report on the raw demand reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import normalized_id


def avg_weekly_demand(daily: DataFrame) -> DataFrame:
    """7 × mean daily demand per product, over its zero-filled days."""
    return daily.groupBy("product_id").agg(
        (F.avg("demand") * 7).alias("avg_weekly_demand"),
        F.count(F.lit(1)).alias("n_days"))


def warehouse_capacity(master: DataFrame, avg_weekly: DataFrame, factor: float = 1.5) -> DataFrame:
    """W = factor × Σ avg_weekly_demand × unit_volume over valid products with demand."""
    joined = master.select("product_id", "unit_volume").join(
        avg_weekly.select("product_id", "avg_weekly_demand"), "product_id")
    return joined.agg(
        (F.lit(factor) * F.coalesce(F.sum(F.col("avg_weekly_demand") * F.col("unit_volume")),
                                    F.lit(0.0))).alias("capacity_m3"),
        F.count(F.lit(1)).alias("n_products"))


def unforecastable_products(products: DataFrame, daily: DataFrame, min_rows: int = 29) -> DataFrame:
    """Products with fewer than ``min_rows`` daily rows (none counts as 0):
    the feature table leaves out each product's first 28 rows."""
    counts = daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (products.select("product_id").join(counts, "product_id", "left")
            .select("product_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_days"))
            .where(F.col("n_days") < min_rows))


def dataset_summary(master: DataFrame, suppliers: DataFrame, offers: DataFrame,
                    daily: DataFrame, avg_weekly: DataFrame) -> DataFrame:
    """Row counts of the cleaned inputs and the mean initial cover in weeks."""
    cover = (master.select("product_id", "initial_stock")
             .join(avg_weekly.where(F.col("avg_weekly_demand") > 0), "product_id")
             .agg(F.avg(F.col("initial_stock") / F.col("avg_weekly_demand")).alias("m")))
    spark = master.sparkSession
    return spark.range(1).select(
        master.select(F.count(F.lit(1))).scalar().alias("n_products"),
        suppliers.select(F.count(F.lit(1))).scalar().alias("n_suppliers"),
        offers.select(F.count(F.lit(1))).scalar().alias("n_offers"),
        daily.select(F.count(F.lit(1))).scalar().alias("n_demand_rows"),
        cover.select("m").scalar().cast("double").alias("mean_initial_weeks"))


QUALITY_KINDS = ["respelled", "unknown_product", "null_demand", "repeat", "superseded"]


def demand_quality_report(reports: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of each kind of defect in the raw reports, one row per kind.

    The raw reports are shuffled once, hash-partitioned by (normalized id,
    day), which spreads a product that holds many reports over its days.  On
    that partitioning, without another shuffle, rows collapse to distinct
    rows with their number of copies, and a window finds the newest report
    with demand per (id, day, location).  Each id is then reduced to one row
    of partial counts.  The product master is joined only to that per-id
    table: whether an id is known is the same for all of its reports.
    """
    norm = (reports.withColumn("_norm", normalized_id("product_id"))
            .repartition("_norm", "date"))
    copies = (norm.groupBy("_norm", *reports.columns)
              .agg(F.count(F.lit(1)).alias("copies")))
    has_demand = F.col("demand").isNotNull()
    newest = F.max(F.when(has_demand, F.col("recorded_at"))).over(
        Window.partitionBy("_norm", "date", "location_id"))
    per_id = (copies.withColumn("_newest", newest)
              .groupBy("_norm")
              .agg(F.sum("copies").alias("n"),
                   F.sum(F.when(F.col("product_id") != F.col("_norm"), F.col("copies"))
                         .otherwise(0)).alias("respelled"),
                   F.sum(F.when(~has_demand, F.col("copies")).otherwise(0)).alias("null_demand"),
                   F.sum(F.col("copies") - 1).alias("repeat"),
                   F.sum(F.when(has_demand & (F.col("recorded_at") < F.col("_newest")), 1)
                         .otherwise(0)).alias("superseded")))
    known = products.select(F.col("product_id").alias("_norm")).distinct()
    flagged = per_id.join(known.withColumn("_known", F.lit(True)), "_norm", "left")
    is_known = F.col("_known").isNotNull()
    counts = flagged.agg(
        F.sum("respelled").alias("respelled"),
        F.sum(F.when(~is_known, F.col("n")).otherwise(0)).alias("unknown_product"),
        F.sum("null_demand").alias("null_demand"),
        F.sum("repeat").alias("repeat"),
        F.sum(F.when(is_known, F.col("superseded")).otherwise(0)).alias("superseded"))
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(0)).cast("bigint")
                 .alias("n_rows"))
        for k in QUALITY_KINDS])).alias("r"))
    return stacked.select("r.kind", "r.n_rows")
