"""Forecast accuracy over the three-month holdout.

The holdout is the span after the cutoff (the latest daily date minus three
calendar months) up to the latest daily date.  Holdout scores pair daily
quantile forecasts with actual demand; every accuracy report starts there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.columns import pinball, week_start
from restock.functions.stats import exact_percentiles, rank_within

LEVELS = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


def last_day(daily: DataFrame) -> Column:
    """The latest daily date over all products, as a scalar subquery."""
    return daily.agg(F.max("date")).scalar()


def holdout_scores(daily: DataFrame, forecasts: DataFrame, months: int = 3) -> DataFrame:
    """Daily quantile forecasts in the holdout matched with actual demand."""
    end = last_day(daily)
    start = F.add_months(end, -months)
    window = forecasts.where((F.col("date") > start) & (F.col("date") <= end))
    return (window.join(daily, ["product_id", "date"])
            .select("product_id", "date", "demand", "q10", "q50", "q90"))


def quantile_coverage(scores: DataFrame, master: DataFrame) -> DataFrame:
    """Share of holdout days with demand strictly below each quantile, per category."""
    below = {k: F.avg(F.when(F.col("demand") < F.col(k), 1.0).otherwise(0.0)) for k in LEVELS}
    return (scores.join(master.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[below[k].alias(f"below_{k}") for k in LEVELS]))


def pinball_loss(scores: DataFrame) -> DataFrame:
    """Mean pinball loss of each quantile per product."""
    return scores.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(pinball(a, F.col("demand").cast("double"), F.col(k))).alias(f"loss_{k}")
          for k, a in LEVELS.items()])


def product_mape(scores: DataFrame) -> DataFrame:
    """Mean |demand − q50| / demand per product over days with demand > 0 (a fraction)."""
    d = F.col("demand").cast("double")
    return (scores.where(F.col("demand") > 0).groupBy("product_id")
            .agg(F.avg(F.abs(d - F.col("q50")) / d).alias("mape"),
                 F.count(F.lit(1)).alias("n_rows")))


def forecast_monitor(scores: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Size and direction of the median forecast's error per product.

    ``bias`` is Σ (q50 − demand) / Σ demand, null without demand; ``mape`` as
    in ``product_mape``, null without a day with demand; ``alert`` marks a mape
    above ``threshold``.
    """
    d = F.col("demand").cast("double")
    rows = scores.groupBy("product_id").agg(
        F.count("*").alias("n_days"), (F.sum(F.col("q50") - d) / F.nullif(F.sum(d), F.lit(0.0))).alias("bias"),
        F.avg(F.when(d > 0, F.abs(d - F.col("q50")) / d)).alias("mape"))
    return rows.withColumn("alert", F.coalesce(F.col("mape") > threshold, F.lit(False)))


def weekly_errors(scores: DataFrame) -> DataFrame:
    """Actual and predicted (Σ q50) demand and their signed difference per
    product and Monday-to-Sunday week; partial weeks count."""
    return (scores.groupBy("product_id", week_start("date").alias("week"))
            .agg(F.sum("demand").cast("bigint").alias("actual"), F.sum("q50").alias("pred"))
            .withColumn("error", F.col("actual") - F.col("pred")))


def empirical_sigma(errors: DataFrame) -> DataFrame:
    """Sample standard deviation of weekly errors per product (null for one week)."""
    return errors.groupBy("product_id").agg(
        F.stddev_samp("error").alias("sigma_emp"), F.count(F.lit(1)).alias("n_weeks"))


def accuracy_summary(mape: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Unweighted mean and exact median MAPE, products above the threshold, count."""
    med = exact_percentiles(mape, [], "mape", {"median": 0.5}).select("median").scalar()
    return mape.agg(
        F.avg("mape").alias("mean_mape"),
        med.alias("median_mape"),
        F.count(F.when(F.col("mape") > threshold, 1)).alias("n_above"),
        F.count(F.lit(1)).alias("n_products"))


def mape_by_category(mape: DataFrame, master: DataFrame) -> DataFrame:
    """Minimum, exact median, maximum and mean MAPE in percent per category."""
    pct = (mape.join(master.select("product_id", "category"), "product_id")
           .select("product_id", "category", (F.col("mape") * 100).alias("pct")))
    med = exact_percentiles(pct, ["category"], "pct", {"median_pct": 0.5}).drop("n")
    stats = pct.groupBy("category").agg(
        F.min("pct").alias("min_pct"), F.max("pct").alias("max_pct"),
        F.avg("pct").alias("mean_pct"), F.count(F.lit(1)).alias("n_products"))
    return stats.join(med, "category").select(
        "category", "min_pct", "median_pct", "max_pct", "mean_pct", "n_products")


def representative_backtest(mape: DataFrame, master: DataFrame, scores: DataFrame) -> DataFrame:
    """Holdout days of the two products at the middle of each category's
    MAPE ranking (0-based ranks n div 2 − 1 and n div 2; only 0 when n = 1)."""
    cat = mape.join(master.select("product_id", "category"), "product_id")
    ranked = rank_within(cat, ["category"], ["mape", "product_id"], "mape_rank")
    sizes = cat.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    mid = F.floor(F.col("_n") / 2)
    chosen = (ranked.join(sizes, "category")
              .where((F.col("mape_rank") == mid) | (F.col("mape_rank") == mid - 1))
              .where(F.col("mape_rank") < F.col("_n"))
              .select("product_id", "category", F.col("mape_rank").cast("int")))
    return chosen.join(scores, "product_id").select(
        "category", "product_id", "mape_rank", "date", "demand", "q10", "q50", "q90")
