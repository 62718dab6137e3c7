"""Weekly demand, sigma and safety stock from daily quantiles, and checks of
a weekly forecast against its rules and against another forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.stats import describe

#: z of the q10–q90 spread used to turn it into a daily sigma.
SPREAD_Z = 1.645
#: Service z of the safety stock.
SERVICE_Z = 1.645
SIGMA_FLOOR = 0.01


def horizon_days(daily_quantiles: DataFrame, last_day, n_days: int = 28) -> DataFrame:
    """Daily quantiles in the ``n_days`` after ``last_day``, with 1-based 7-day period."""
    start = F.date_add(last_day, 1)
    return (daily_quantiles
            .where((F.col("date") >= start) & (F.col("date") <= F.date_add(last_day, n_days)))
            .withColumn("period_t", (F.floor(F.datediff("date", start) / 7) + 1).cast("int")))


def weekly_rollup(horizon: DataFrame, spread_z: float = SPREAD_Z,
                  keys: Sequence[str] = ("product_id", "period_t")) -> DataFrame:
    """demand_hat = max(Σ q50, 0) and sigma = max(√Σ σ², 0.01) per product and
    period, with daily σ = (q90 − q10) / (2 z); crossed quantiles give a negative
    σ whose square is used as is."""
    sd = (F.col("q90") - F.col("q10")) / (2 * spread_z)
    return horizon.groupBy(*keys).agg(
        F.greatest(F.sum("q50"), F.lit(0.0)).alias("demand_hat"),
        F.greatest(F.sqrt(F.sum(sd * sd)), F.lit(SIGMA_FLOOR)).alias("sigma"),
        F.count(F.lit(1)).alias("n_days"))


def safety_stock(rollup: DataFrame, sigma_emp: DataFrame | None, lead_times: DataFrame,
                 z: float = SERVICE_Z) -> DataFrame:
    """Hybrid sigma = max(rollup sigma, empirical sigma or 0, 0.01) and
    safety stock = max(z × sigma × √lead time, 0) per product and period."""
    out = rollup.join(lead_times.select("product_id", "lead_time_weeks"), "product_id", "left")
    if sigma_emp is not None:
        out = out.join(sigma_emp.select("product_id", "sigma_emp"), "product_id", "left")
        sigma = F.greatest(F.col("sigma"), F.coalesce("sigma_emp", F.lit(0.0)), F.lit(SIGMA_FLOOR))
    else:
        sigma = F.col("sigma")
    lt = F.coalesce(F.col("lead_time_weeks"), F.lit(1)).cast("double")
    return (out.withColumn("sigma", sigma)
            .select("product_id", "period_t", "demand_hat", "sigma",
                    F.greatest(F.lit(z) * F.col("sigma") * F.sqrt(lt), F.lit(0.0))
                    .alias("safety_stock")))


METRICS = ["demand_hat", "sigma", "safety_stock"]


def forecast_diff(new: DataFrame, old: DataFrame) -> DataFrame:
    """Mean absolute and percent differences per forecast column, matched rows only."""
    o = old.select("product_id", "period_t", *[F.col(m).alias(f"old_{m}") for m in METRICS])
    pairs = new.join(o, ["product_id", "period_t"])
    long = pairs.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("new"), F.col(f"old_{m}").alias("old"))
        for m in METRICS])).alias("x")).select("x.*")
    d = F.abs(F.col("new") - F.col("old"))
    pct = 100 * d / F.greatest(F.col("old"), F.lit(1e-6))
    return long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(d).alias("mean_abs_diff"),
        F.avg(pct).alias("mean_pct_diff"), F.max(pct).alias("max_pct_diff"))


CHECK_RULES = ["demand_hat_negative", "sigma_below_floor", "safety_stock_negative",
               "period_out_of_range", "missing_products"]


def forecast_checks(forecast: DataFrame, expected_products: DataFrame, n_periods: int = 4) -> DataFrame:
    """Violation count of each sanity rule of a weekly forecast.

    missing_products counts expected products without a forecast row plus
    forecast products that are not expected.
    """
    counts = forecast.agg(
        F.count(F.when(F.col("demand_hat") < 0, 1)).alias("demand_hat_negative"),
        F.count(F.when(F.col("sigma") < SIGMA_FLOOR, 1)).alias("sigma_below_floor"),
        F.count(F.when(F.col("safety_stock") < 0, 1)).alias("safety_stock_negative"),
        F.count(F.when(~F.col("period_t").between(1, n_periods), 1)).alias("period_out_of_range"))
    have = forecast.select("product_id").distinct()
    want = expected_products.select("product_id").distinct()
    missing = (want.join(have, "product_id", "left_anti").select(F.count(F.lit(1))).scalar()
               + have.join(want, "product_id", "left_anti").select(F.count(F.lit(1))).scalar())
    row = counts.withColumn("missing_products", missing)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_violations"))
        for r in CHECK_RULES])).alias("x")).select("x.*")


def forecast_diff_by_category(new: DataFrame, old: DataFrame, master: DataFrame) -> DataFrame:
    """Old and new mean safety stock per category and period (full outer)."""
    cats = master.select("product_id", "category")

    def side(df, name):
        return (df.join(cats, "product_id").groupBy("category", "period_t")
                .agg(F.avg("safety_stock").alias(name)))
    return (side(old, "old_mean_ss").join(side(new, "new_mean_ss"), ["category", "period_t"], "full")
            .select("category", "period_t", "old_mean_ss", "new_mean_ss"))


def safety_stock_adequacy(forecast: DataFrame, errors: DataFrame) -> DataFrame:
    """Summary over products of mean safety stock / max(p95 of signed weekly error, 1).

    The p95 groups one product's holdout weeks, which the calendar bounds.
    """
    p95 = errors.groupBy("product_id").agg(F.percentile("error", 0.95).alias("p95"))
    ss = forecast.groupBy("product_id").agg(F.avg("safety_stock").alias("mean_ss"))
    ratio = ss.join(p95, "product_id").select(
        (F.col("mean_ss") / F.greatest(F.col("p95"), F.lit(1.0))).alias("ratio"))
    return describe(ratio, [], "ratio")


def safety_weeks_profile(forecast: DataFrame) -> DataFrame:
    """Summary per period of safety stock in weeks of forecast demand."""
    weeks = forecast.select("period_t", (F.col("safety_stock")
                                         / F.greatest(F.col("demand_hat"), F.lit(1.0))).alias("w"))
    return describe(weeks, ["period_t"], "w")


def stock_coverage(master: DataFrame, forecast: DataFrame, avg_weekly: DataFrame) -> DataFrame:
    """Initial and safety stock in weeks of average demand per product, with portfolio means."""
    ss = forecast.groupBy("product_id").agg(F.avg("safety_stock").alias("mean_ss"))
    per = (master.select("product_id", "initial_stock").join(ss, "product_id")
           .join(avg_weekly.where(F.col("avg_weekly_demand") > 0), "product_id")
           .select("product_id",
                   (F.col("initial_stock") / F.col("avg_weekly_demand")).alias("initial_weeks"),
                   (F.col("mean_ss") / F.col("avg_weekly_demand")).alias("ss_weeks")))
    per = per.withColumn("buffer_weeks", F.col("initial_weeks") - F.col("ss_weeks"))
    means = per.agg(F.avg("initial_weeks"), F.avg("ss_weeks"))
    return per.select("product_id", "initial_weeks", "ss_weeks", "buffer_weeks",
                      means.select("avg(initial_weeks)").scalar().alias("mean_initial_weeks"),
                      means.select("avg(ss_weeks)").scalar().alias("mean_ss_weeks"))
