"""Jobs on saved forecasts: holdout accuracy, the weekly forecast with safety
stock from daily horizon quantiles, and checks of the saved weekly forecast."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from restock.operators import accuracy as a
from restock.operators import safety as s
from restock.plans.inputs import Inputs
from restock.session import Workspace


class ForecastInputs(Inputs):
    """Inputs plus the derived accuracy tables of a folder."""

    @property
    def scores(self) -> DataFrame:
        return a.holdout_scores(self.daily, self.raw.quantile_forecasts)

    @cached_property
    def mape(self) -> DataFrame:
        """Holdout MAPE per product, written once per job: the reports on it
        read it for their medians and again for their other figures."""
        return self.workspace.write(a.product_mape(self.scores), "product_mape")

    @property
    def errors(self) -> DataFrame:
        return a.weekly_errors(self.scores)

    @property
    def rollup(self) -> DataFrame:
        days = s.horizon_days(self.raw.quantile_forecasts, a.last_day(self.daily))
        return s.weekly_rollup(days)

    @property
    def new_forecast(self) -> DataFrame:
        return s.safety_stock(self.rollup, a.empirical_sigma(self.errors), self.lead_times)


def holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved daily quantiles paired with actual demand over the holdout."""
    return ForecastInputs(spark, base_dir).scores


def quantile_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of holdout demand below each quantile, per category."""
    fi = ForecastInputs(spark, base_dir)
    return a.quantile_coverage(fi.scores, fi.master)


def pinball_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean pinball loss of each saved quantile per product."""
    return a.pinball_loss(ForecastInputs(spark, base_dir).scores)


def product_mape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout MAPE of the median forecast per product."""
    return ForecastInputs(spark, base_dir).mape


def weekly_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual minus forecast demand per product and holdout week."""
    return ForecastInputs(spark, base_dir).errors


def empirical_sigma(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of weekly forecast errors per product."""
    return a.empirical_sigma(ForecastInputs(spark, base_dir).errors)


def weekly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly demand and sigma per product and planning period."""
    return ForecastInputs(spark, base_dir).rollup


def safety_stock(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly forecast with hybrid sigma and safety stock; writes ``weekly_forecast``."""
    fi = ForecastInputs(spark, base_dir)
    return Workspace(spark, out_dir, "safety-stock").write(fi.new_forecast, "weekly_forecast")


def accuracy_summary(spark: SparkSession, base_dir: str, threshold: float = 0.30) -> DataFrame:
    """Mean and median product MAPE and products above the threshold."""
    return a.accuracy_summary(ForecastInputs(spark, base_dir).mape, threshold)


def mape_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of product MAPE per category, in percent."""
    fi = ForecastInputs(spark, base_dir)
    return a.mape_by_category(fi.mape, fi.master)


def representative_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout days of the two median-MAPE products per category."""
    fi = ForecastInputs(spark, base_dir)
    return a.representative_backtest(fi.mape, fi.master, fi.scores)


def safety_stock_adequacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved safety stock against the p95 of weekly forecast error, summarised."""
    fi = ForecastInputs(spark, base_dir)
    return s.safety_stock_adequacy(fi.raw.weekly_forecast, fi.errors)


def safety_weeks_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved safety stock in weeks of forecast demand, per period."""
    return s.safety_weeks_profile(ForecastInputs(spark, base_dir).raw.weekly_forecast)


def forecast_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the recomputed weekly forecast moved from the saved one."""
    fi = ForecastInputs(spark, base_dir)
    return s.forecast_diff(fi.new_forecast, fi.raw.weekly_forecast)


def forecast_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sanity-rule violations of the saved weekly forecast."""
    fi = ForecastInputs(spark, base_dir)
    return s.forecast_checks(fi.raw.weekly_forecast, fi.raw.products)


def forecast_diff_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old and new mean safety stock per category and period."""
    fi = ForecastInputs(spark, base_dir)
    return s.forecast_diff_by_category(fi.new_forecast, fi.raw.weekly_forecast, fi.master)


def stock_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Initial and safety stock in weeks of average demand per product."""
    fi = ForecastInputs(spark, base_dir)
    return s.stock_coverage(fi.master, fi.raw.weekly_forecast, fi.avg_weekly)
