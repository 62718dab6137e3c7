"""Time-series features of daily demand.

All windows share one partitioning (product) and one ordering (date), so
Spark sorts once for the whole feature set.  A window partition holds one
product's days, which is bounded by the length of the history, not by the
number of raw reports: even a product holding a large share of all reports
has one row per day here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.columns import day_of_week, product_code
from restock.session import shared_root

LAGS = (7, 14, 28)
ROLLING = (7, 28)
CALENDAR = ["day_of_week", "week_of_year", "month", "quarter", "is_weekend", "day_of_year"]
LAG_ROLLING = ["lag_7", "lag_14", "lag_28", "rolling_mean_7", "rolling_mean_28",
               "rolling_std_7", "rolling_std_28"]
#: Model inputs, in the order the quantile models see them.
MODEL_FEATURES = ["product_code", *CALENDAR, *LAG_ROLLING]
FEATURE_COLUMNS = ["date", "product_id", "product_code", *CALENDAR, *LAG_ROLLING, "demand"]
WARMUP_ROWS = max(max(LAGS), max(ROLLING))


def calendar_columns(date: str = "date") -> dict:
    """Calendar parts: Monday-0 weekday, ISO week, month, quarter, weekend flag, day of year."""
    d = F.col(date)
    return {
        "day_of_week": day_of_week(d),
        "week_of_year": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "is_weekend": F.when(day_of_week(d) >= 5, 1).otherwise(0),
        "day_of_year": F.dayofyear(d),
    }


def feature_table(daily: DataFrame) -> DataFrame:
    """Lags and trailing statistics counted in rows, calendar parts and the
    numeric product code; each product's first 28 rows are left out."""
    w = Window.partitionBy("product_id").orderBy("date")
    demand = F.col("demand").cast("double")
    cols = dict(calendar_columns())
    for n in LAGS:
        cols[f"lag_{n}"] = F.lag(demand, n).over(w)
    for n in ROLLING:
        frame = w.rowsBetween(-n, -1)
        cols[f"rolling_mean_{n}"] = F.avg(demand).over(frame)
        cols[f"rolling_std_{n}"] = F.coalesce(F.stddev_samp(demand).over(frame), F.lit(0.0))
    cols["product_code"] = product_code("product_id")
    cols["_row"] = F.row_number().over(w)
    out = daily.select("product_id", "date", "demand",
                       *[c.alias(k) for k, c in cols.items()])
    return out.where(F.col("_row") > WARMUP_ROWS).select(*FEATURE_COLUMNS)


def normalized_features(features: DataFrame, eps: float = 1e-6) -> DataFrame:
    """Each lag and rolling feature over the row's 28-day mean (+ eps)."""
    denom = F.col("rolling_mean_28") + F.lit(eps)
    return features.select("product_id", "date",
                           *[(F.col(c) / denom).alias(f"{c}_ratio") for c in LAG_ROLLING])


HIST_RATIOS = [f"{c}_ratio" for c in LAG_ROLLING]
HIST_CALENDAR = ["day_of_week", "week_of_year", "month", "is_weekend", "day_of_year"]


def feature_histograms(features: DataFrame, master: DataFrame, max_bins: int = 40,
                       ratio_clip: float = 4.0) -> DataFrame:
    """Density histograms per category of the clipped ratios and calendar parts.

    Bins are equal-width over each (category, feature) group's own range,
    the last bin closed; a group with one distinct value gets one bin of
    width 1 centred on it.  Empty bins are included.
    """
    denom = F.col("rolling_mean_28") + F.lit(1e-6)
    joined = (features.select("product_id", *HIST_CALENDAR, *[
        F.least(F.greatest(F.col(c) / denom, F.lit(0.0)), F.lit(ratio_clip)).alias(f"{c}_ratio") for c in LAG_ROLLING])
              .join(master.select("product_id", "category"), "product_id"))
    # One row per category and kind of day, which the calendar bounds: enough for all ranges and all calendar parts.
    # Checkpointed, as three branches read it and would each compute the features anew.
    shared_root(features.sparkSession)
    days = joined.groupBy("category", *HIST_CALENDAR).agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in HIST_RATIOS]).checkpoint()
    ranges = ([F.struct(F.lit(c).alias("feature"), F.col(f"{c}.lo").alias("lo"), F.col(f"{c}.hi").alias("hi"),
                        F.lit(False).alias("calendar")) for c in HIST_RATIOS]
              + [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("lo"),
                          F.col(c).cast("double").alias("hi"), F.lit(True).alias("calendar")) for c in HIST_CALENDAR])
    bounds = days.select("category", "n", F.explode(F.array(*ranges)).alias("p")).groupBy("category", "p.feature").agg(
        F.min("p.lo").alias("lo"), F.max("p.hi").alias("hi"),
        F.sum("n").alias("n_group"), F.first("p.calendar").alias("calendar"),
        F.count_distinct(F.when(F.col("p.calendar"), F.col("p.lo"))).alias("n_distinct"))
    long = reduce(DataFrame.unionByName, [
        rows.select("category", n.alias("n"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])).alias("p"))
        .select("category", "n", "p.feature", "p.value")
        for rows, n, names in ((joined, F.lit(1).cast("bigint"), HIST_RATIOS), (days, F.col("n"), HIST_CALENDAR))])
    bounds = bounds.select(
        "category", "feature", "n_group",
        F.when(F.col("hi") == F.col("lo"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .when(F.col("calendar"), F.least(F.lit(max_bins), F.col("n_distinct")))
        .otherwise(F.lit(max_bins)).cast("int").alias("n_bins"))
    # One row per (category, feature): a few dozen at most, so broadcasting is bounded.
    binned = long.join(F.broadcast(bounds), ["category", "feature"]).select(
        "category", "feature", "n",
        F.least(F.floor((F.col("value") - F.col("lo")) * F.col("n_bins")
                        / (F.col("hi") - F.col("lo"))).cast("int") + 1,
                F.col("n_bins")).alias("bin"))
    counts = binned.groupBy("category", "feature", "bin").agg(F.sum("n").alias("n"))
    grid = bounds.select("category", "feature", "lo", "hi", "n_bins", "n_group",
                         F.explode(F.sequence(F.lit(1), F.col("n_bins"))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("n_bins")
    return (grid.join(counts, ["category", "feature", "bin"], "left")
            .select("category", "feature", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    (F.coalesce("n", F.lit(0)) / (F.col("n_group") * width)).alias("density")))
