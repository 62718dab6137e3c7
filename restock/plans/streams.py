"""Streaming jobs over the demand reports of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.session import Workspace
from restock.sources.tables import Tables
from restock.streaming.demand_stream import run_ingest


def _reports(base_dir: str) -> str:
    """A pattern for exactly this table, as a stream reads a pattern whether it names a file or a folder of them."""
    return f"{base_dir}/demand_histor[y].parquet"


def demand_ingest_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Daily demand kept current by streaming the reports; resumes from the
    checkpoints under ``root`` when given (a fresh folder otherwise) and
    writes the resulting daily table."""
    ws = Workspace(spark, out_dir, "demand-stream")
    root = root or ws.table_path("stream")
    daily = run_ingest(spark, _reports(base_dir), Tables(spark, base_dir).products, root, "day")
    return ws.write(daily, "daily_demand")


def weekly_demand_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         root: str | None = None) -> DataFrame:
    """Weekly demand per product kept current by streaming the reports."""
    ws = Workspace(spark, out_dir, "weekly-stream")
    root = root or ws.table_path("stream")
    weekly = run_ingest(spark, _reports(base_dir), Tables(spark, base_dir).products, root, "week")
    return ws.write(weekly, "weekly_demand")


def forecast_monitor_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Error and bias of the saved median forecast per product, kept current
    by streaming the reports, to show which products need a new model."""
    ws = Workspace(spark, out_dir, "monitor-stream")
    root = root or ws.table_path("stream")
    tables = Tables(spark, base_dir)
    monitor = run_ingest(spark, _reports(base_dir), tables.products, root, "monitor", forecasts=tables.quantile_forecasts)
    return ws.write(monitor, "forecast_monitor")
