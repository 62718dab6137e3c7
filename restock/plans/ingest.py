"""Jobs that clean and summarise the raw inputs of one folder.

Every function takes the session and the folder holding the raw Parquet
tables.  Jobs that persist their result write into a fresh run folder below
``out_dir`` (default: the session's shared checkpoint folder) and return the
table read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import master as m
from restock.plans.inputs import Inputs, written_daily_demand
from restock.session import Workspace
from restock.sources import cleaning as c


def demand_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw sales reports into one demand value per product and day.

    Writes ``daily_demand``, the per-day sums it is filled from
    (``daily_sums``) and ``demand_quarantine`` (unknown ids, null demand).
    """
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "demand-ingest")
    ws.write(c.set_aside_reports(inp.raw.demand_history, inp.raw.products), "demand_quarantine")
    return written_daily_demand(ws, inp.raw.demand_history, inp.raw.products)


def demand_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of respelled ids, unknown ids, null demand, repeats and superseded reports."""
    inp = Inputs(spark, base_dir)
    return m.demand_quality_report(inp.raw.demand_history, inp.raw.products)


def product_master_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the product master, normalize categories and derive lead times.

    Writes ``products`` (valid rows) and ``product_quarantine``.
    """
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "product-master")
    ws.write(c.rejected_products(inp.raw.products), "product_quarantine")
    return ws.write(inp.master, "products")


def offer_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the quote log into one current offer per product and supplier.

    Writes ``offers`` and ``offer_quarantine`` (unknown product or supplier).
    """
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "offer-upsert")
    ws.write(c.rejected_offers(inp.raw.supplier_offers, inp.raw.products, inp.raw.suppliers),
             "offer_quarantine")
    return ws.write(inp.offers, "offers")


def unforecastable_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with 28 or fewer daily rows, which get no feature row."""
    inp = Inputs(spark, base_dir)
    return m.unforecastable_products(inp.raw.products, inp.daily)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of the cleaned inputs and the mean initial stock cover in weeks."""
    inp = Inputs(spark, base_dir)
    return m.dataset_summary(inp.master, inp.raw.suppliers, inp.offers, inp.daily, inp.avg_weekly)


def product_lead_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planning lead time per product: its slowest current offer, 1 without offers."""
    return Inputs(spark, base_dir).lead_times


def avg_weekly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean weekly demand per product from the cleaned daily history."""
    return Inputs(spark, base_dir).avg_weekly


def warehouse_capacity(spark: SparkSession, base_dir: str, factor: float = 1.5) -> DataFrame:
    """The shared warehouse volume limit W."""
    return Inputs(spark, base_dir).capacity(factor)
