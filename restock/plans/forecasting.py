"""Forecasting jobs: train quantile models, score the holdout, forecast the
horizon recursively, and build and validate the weekly forecast with safety
stock that the planner uses.

Jobs that train write the feature table and the model table first and read
them back, so the later stages (scoring, recursion, roll-up) start from
written files rather than recomputing features or retraining after a lost
executor.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import accuracy as a
from restock.operators import forecast_model as fm
from restock.operators import master as m
from restock.operators import safety as s
from restock.operators.booster import BoosterParams
from restock.operators.features import feature_table
from restock.plans.inputs import Inputs
from restock.session import Workspace


class ForecastValidationError(RuntimeError):
    """A rebuilt forecast broke at least one of its sanity rules."""


@dataclass
class TrainedModels:
    features: DataFrame       # written feature table
    model: DataFrame          # written model table (trees as rows)
    scores: DataFrame         # written holdout scores, one day ahead


def train_and_score(inp: Inputs, ws: Workspace, params: BoosterParams | None = None) -> TrainedModels:
    """Write features, train on rows up to the cutoff, score the rows after it."""
    features = ws.write(feature_table(inp.daily), "features")
    cutoff = fm.holdout_cutoff(features)
    train = features.where(F.col("date") <= cutoff)
    model = ws.write(fm.train_quantile_models(ws, train, params), "quantile_models")
    scores = ws.write(fm.score(model, features.where(F.col("date") > cutoff)), "holdout_scores")
    return TrainedModels(features, model, scores)


def quantile_model_train(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         params: BoosterParams | None = None) -> DataFrame:
    """Train q10, q50 and q90 models and score the three-month holdout one day
    ahead; writes features, the models and the holdout scores."""
    inp = Inputs(spark, base_dir)
    return train_and_score(inp, Workspace(spark, out_dir, "model-train"), params).scores


def recursive_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       params: BoosterParams | None = None, n_days: int = 28) -> DataFrame:
    """Daily q10, q50 and q90 for the days after the history from the trained
    models, each day's median feeding the next day's lags and statistics."""
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "recursive-forecast")
    trained = train_and_score(inp, ws, params)
    return ws.write(fm.recursive_forecast(trained.model, fm.history_tails(inp.daily), n_days),
                    "daily_forecast")


def formula_recursive_forecast(spark: SparkSession, base_dir: str, n_days: int = 28) -> DataFrame:
    """Recursive daily forecast with the fixed formula model."""
    inp = Inputs(spark, base_dir)
    return fm.formula_recursive_forecast(fm.history_tails(inp.daily), n_days)


def feature_importance(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       params: BoosterParams | None = None) -> DataFrame:
    """Total split gain per feature in each trained quantile model."""
    inp = Inputs(spark, base_dir)
    trained = train_and_score(inp, Workspace(spark, out_dir, "feature-importance"), params)
    return fm.feature_importance(trained.model)


def rolling_origin_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            params: BoosterParams | None = None, days_back: tuple[int, ...] = (84, 56, 28),
                            n_days: int = 28) -> DataFrame:
    """Errors of the recursive forecast that planning uses, made at several past dates.

    At each origin, ``days_back`` before the last day, models learn from the
    feature rows up to it and forecast the next ``n_days``, each day's median
    feeding the next day's features.  Returns actual and forecast demand per
    origin, product and 7-day period, and writes the models and daily forecasts
    of each origin.  Origins before the first feature row are left out.
    """
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "backtest")
    features = ws.write(feature_table(inp.daily), "features")
    last_day = inp.daily.agg(F.max("date")).first()[0]

    def forecast(origin: dt.date) -> DataFrame | None:
        until = F.col("date") <= F.lit(origin)
        if features.where(until).isEmpty():
            return None
        own = Workspace(spark, ws.path, f"origin-{origin}")
        model = own.write(fm.train_quantile_models(own, features.where(until), params), "quantile_models")
        daily = own.write(fm.recursive_forecast(model, fm.history_tails(inp.daily.where(until)), n_days), "daily_forecast")
        return daily.join(inp.daily, ["product_id", "date"]).withColumn("origin", F.lit(origin))

    # each training is many short passes, so those of different origins fill one another's gaps
    with ThreadPoolExecutor(len(days_back)) as pool:
        made = list(pool.map(forecast, [last_day - dt.timedelta(days=back) for back in days_back]))
    days = reduce(DataFrame.unionByName, [daily for daily in made if daily is not None])
    key = ["origin", "product_id", "period_t"]
    actual = days.groupBy(*key).agg(F.sum("demand").alias("actual"))
    return ws.write(actual.join(s.weekly_rollup(days, keys=key), key).select(
        *key, "actual", "demand_hat", "sigma", (F.col("actual") - F.col("demand_hat")).alias("error")), "backtest")


@dataclass
class ForecastRun:
    weekly: DataFrame         # product_id, period_t, demand_hat, sigma, safety_stock
    daily: DataFrame          # recursive daily quantiles
    errors: DataFrame         # weekly holdout errors of the trained median model
    short: DataFrame          # products with too little history
    workspace: Workspace


def run_forecast(inp: Inputs, ws: Workspace, params: BoosterParams | None = None,
                 n_days: int = 28) -> ForecastRun:
    trained = train_and_score(inp, ws, params)
    daily = ws.write(fm.recursive_forecast(trained.model, fm.history_tails(inp.daily), n_days),
                     "daily_forecast")
    errors = a.weekly_errors(trained.scores)
    weekly = s.safety_stock(s.weekly_rollup(daily), a.empirical_sigma(errors), inp.lead_times)
    weekly = ws.write(weekly, "weekly_forecast")
    short = ws.write(m.unforecastable_products(inp.raw.products, inp.daily), "unforecastable_products")
    return ForecastRun(weekly, daily, errors, short, ws)


def forecast_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 params: BoosterParams | None = None) -> DataFrame:
    """End-to-end forecast: features, models, recursive daily forecast, weekly
    demand and sigma, and safety stock per product and planning period.

    Writes every stage; products with too little history are written to
    ``unforecastable_products`` instead of being dropped silently.
    """
    inp = Inputs(spark, base_dir)
    return run_forecast(inp, Workspace(spark, out_dir, "forecast-run"), params).weekly


def forecast_validation_run(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            params: BoosterParams | None = None,
                            fail_on_violation: bool = True) -> DataFrame:
    """Rebuild the forecast, write its comparison with the saved forecast and
    its safety-stock adequacy, and check its five sanity rules.

    Raises ``ForecastValidationError`` when a rule is broken (unless
    ``fail_on_violation`` is False); returns the rule counts.
    """
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "forecast-validation")
    run = run_forecast(inp, ws, params)
    expected = inp.avg_weekly.where(F.col("n_days") > 28).select("product_id")
    checks = ws.write(s.forecast_checks(run.weekly, expected), "forecast_checks")
    ws.write(s.forecast_diff(run.weekly, inp.raw.weekly_forecast), "forecast_diff")
    ws.write(s.safety_stock_adequacy(run.weekly, run.errors), "safety_stock_adequacy")
    ws.write(s.safety_weeks_profile(run.weekly), "safety_weeks_profile")
    broken = [r["rule"] for r in checks.where(F.col("n_violations") > 0).collect()]
    if broken and fail_on_violation:
        raise ForecastValidationError(f"forecast breaks: {', '.join(sorted(broken))}")
    return checks
