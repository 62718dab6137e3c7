"""Cleaned inputs of one folder of raw tables, built lazily and shared by
the jobs so that each query plan reads each raw table once per use."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from restock.operators import master as m
from restock.sources import cleaning as c
from restock.session import Workspace
from restock.sources.tables import Tables


def written_daily_demand(ws: Workspace, reports: DataFrame, products: DataFrame) -> DataFrame:
    """Write the reduced per-day sums, then the zero-filled daily table built
    from them; returns the daily table read back."""
    sums = ws.write(c.daily_sums(reports, products), "daily_sums")
    return ws.write(c.zero_fill(sums), "daily_demand")


class Inputs:
    """Raw tables of ``base_dir`` and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.out_dir = out_dir
        self.raw = Tables(spark, base_dir)

    @cached_property
    def workspace(self) -> Workspace:
        """Run folder for the intermediate tables this job materializes."""
        return Workspace(self.spark, self.out_dir, "inputs")

    @cached_property
    def offers(self) -> DataFrame:
        """Current offer per product and supplier."""
        return c.current_offers(self.raw.supplier_offers, self.raw.products, self.raw.suppliers)

    @cached_property
    def master(self) -> DataFrame:
        """Valid products with normalized category and derived lead time."""
        return c.product_master(self.raw.products, self.offers)

    @cached_property
    def daily_once(self) -> DataFrame:
        """The rows of ``daily`` for jobs that use them once, computed from the written per-day sums.

        They come partitioned by product, as the zero fill leaves them, so
        that windows per product need no further shuffle.
        """
        return c.zero_fill(self.workspace.write(
            c.daily_sums(self.raw.demand_history, self.raw.products), "daily_sums"))

    @cached_property
    def daily(self) -> DataFrame:
        """Zero-filled daily demand per known product, written once per job.

        Most jobs use the daily table several times (for the last day, for
        spans and in joins); reading it back from Parquet means the raw
        reports are scanned and aggregated once, and later date filters are
        pushed into the scan.  The per-day sums are written first, so that the
        zero fill's last day is read from them instead of recomputed.
        """
        return written_daily_demand(self.workspace, self.raw.demand_history, self.raw.products)

    @cached_property
    def avg_weekly(self) -> DataFrame:
        return m.avg_weekly_demand(self.daily)

    @cached_property
    def lead_times(self) -> DataFrame:
        """Lead time and offer count for every product of the raw master."""
        return c.offer_lead_times(self.raw.products, self.offers)

    def capacity(self, factor: float = 1.5) -> DataFrame:
        return m.warehouse_capacity(self.master, self.avg_weekly, factor)
