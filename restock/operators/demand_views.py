"""Descriptive views of demand: weekly totals, box-plot statistics,
seasonality profiles and approximate portfolio statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import day_of_week, normalized_id, week_start
from restock.functions.stats import rank_within


def weekly_demand(daily: DataFrame, master: DataFrame) -> DataFrame:
    """Σ daily demand per valid product and Monday-to-Sunday week, with name and category."""
    weekly = (daily.groupBy("product_id", week_start("date").alias("week"))
              .agg(F.sum("demand").cast("bigint").alias("demand")))
    return weekly.join(master.select("product_id", "name", "category"), "product_id").select(
        "product_id", "week", "demand", "name", "category")


def demand_box_stats(weekly: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of each product's weekly demand,
    and the product's rank by median within its category (ties by id).

    The per-product statistics group by product, whose weeks are bounded by
    the history; the rank within a category uses the distributed ranking.
    """
    w = Window.partitionBy("product_id")
    d = F.col("demand").cast("double")
    fenced = weekly.select(
        "product_id", "category", d.alias("d"),
        F.percentile(d, 0.25).over(w).alias("q1"),
        F.percentile(d, 0.5).over(w).alias("median"),
        F.percentile(d, 0.75).over(w).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    stats = fenced.groupBy("product_id", "category", "q1", "median", "q3").agg(
        F.min(F.when(F.col("d") >= low, F.col("d"))).alias("whisker_low"),
        F.max(F.when(F.col("d") <= high, F.col("d"))).alias("whisker_high"),
        F.count(F.when((F.col("d") < low) | (F.col("d") > high), 1)).alias("n_outliers"))
    ranked = rank_within(stats, ["category"], ["median", "product_id"], "_rank")
    return ranked.select("product_id", "category", "q1", "median", "q3", "whisker_low",
                         "whisker_high", F.col("n_outliers").cast("bigint"),
                         (F.col("_rank") + 1).cast("int").alias("median_rank"))


def _seasonality(daily: DataFrame, master: DataFrame, part_name: str, part) -> DataFrame:
    # Reduce to (product, part) before the join, so the join sees a few rows per product.
    per_product = daily.groupBy("product_id", part.alias(part_name)).agg(
        F.sum("demand").alias("s"), F.count(F.lit(1)).alias("c"))
    return (per_product.join(master.select("product_id", "category"), "product_id")
            .groupBy("category", part_name)
            .agg((F.sum("s") / F.sum("c")).alias("mean_demand"),
                 F.sum("c").cast("bigint").alias("n_rows"))
            .select("category", F.col(part_name).cast("int"), "mean_demand", "n_rows"))


def weekday_seasonality(daily: DataFrame, master: DataFrame) -> DataFrame:
    """Mean daily demand per category and weekday (Monday 0)."""
    return _seasonality(daily, master, "day_of_week", day_of_week("date"))


def monthly_seasonality(daily: DataFrame, master: DataFrame) -> DataFrame:
    """Mean daily demand per category and calendar month, years pooled."""
    return _seasonality(daily, master, "month", F.month("date"))


def approx_weekly_quartiles(weekly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of weekly demand per category (rank error ≤ n / accuracy),
    from mergeable sketches, with the exact count."""
    pct = F.percentile_approx(F.col("demand").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (weekly.groupBy("category")
            .agg(pct.alias("q"), F.count(F.lit(1)).alias("n_weeks"))
            .select("category", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"), F.col("n_weeks").cast("bigint")))


#: A sketch takes 13 KB at the default accuracy, so the sketches of a task take 65 MB.
SKETCHES_PER_TASK = 5_000


def approx_active_locations(reports: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct selling locations per known product (HyperLogLog++),
    with the exact number of usable reports.

    Reports are first reduced to one row per product and location, so a product
    holding many reports does not overload one task.  Each task then sketches
    its own share of the products: sketching before that shuffle would hold a
    sketch of nearly every product in every task.
    """
    usable = (reports.where(F.col("demand").isNotNull())
              .select(normalized_id("product_id").alias("product_id"), "location_id"))
    per_location = usable.groupBy("product_id", "location_id").agg(F.count(F.lit(1)).alias("n_rows")).join(
        products.select("product_id").distinct(), "product_id", "left_semi")
    tasks = max(reports.sparkSession.sparkContext.defaultParallelism, math.ceil(products.count() / SKETCHES_PER_TASK))
    return per_location.repartition(tasks, "product_id").groupBy("product_id").agg(
        F.approx_count_distinct("location_id", rsd).cast("bigint").alias("n_locations"),
        F.sum("n_rows").alias("n_rows"))
