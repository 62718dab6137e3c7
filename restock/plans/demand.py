"""Jobs on the cleaned demand history: the feature table, its scaled and
binned views, weekly totals, box-plot statistics and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import demand_views as v
from restock.operators import features as f
from restock.plans.inputs import Inputs
from restock.session import Workspace


def feature_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-product daily lags, trailing statistics and calendar parts; writes ``features``."""
    inp = Inputs(spark, base_dir)
    return Workspace(spark, out_dir, "features").write(f.feature_table(inp.daily_once), "features")


def normalized_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag and rolling features over each row's 28-day mean."""
    return f.normalized_features(f.feature_table(Inputs(spark, base_dir).daily_once))


def feature_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density histograms of scaled and calendar features per category."""
    inp = Inputs(spark, base_dir)
    return f.feature_histograms(f.feature_table(inp.daily), inp.master)


def weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demand per valid product and calendar week, with name and category."""
    inp = Inputs(spark, base_dir)
    return v.weekly_demand(inp.daily, inp.master)


def demand_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot statistics of weekly demand per product, ranked by median in category."""
    inp = Inputs(spark, base_dir)
    return v.demand_box_stats(v.weekly_demand(inp.daily, inp.master))


def weekday_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily demand per category and weekday."""
    inp = Inputs(spark, base_dir)
    return v.weekday_seasonality(inp.daily, inp.master)


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily demand per category and month."""
    inp = Inputs(spark, base_dir)
    return v.monthly_seasonality(inp.daily, inp.master)


def approx_weekly_demand_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of weekly product demand per category."""
    inp = Inputs(spark, base_dir)
    return v.approx_weekly_quartiles(v.weekly_demand(inp.daily, inp.master))


def approx_active_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct selling locations per product."""
    inp = Inputs(spark, base_dir)
    return v.approx_active_locations(inp.raw.demand_history, inp.raw.products)
