"""Report jobs: the KPI report of a plan, the end-to-end planning run, and
the diagnostics report that writes every diagnostic table in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import accuracy as a
from restock.operators import demand_views as v
from restock.operators import features as f
from restock.operators import plan_reports as r
from restock.operators import planning as p
from restock.operators import safety as s
from restock.plans.accuracy import ForecastInputs
from restock.plans.forecasting import run_forecast
from restock.plans.planning import PlanInputs, plan_view, solve_plan
from restock.session import Workspace

KPI_METRICS = ["mean_mape", "median_mape", "n_products_above", "n_products_scored",
               "purchase_eur", "fixed_eur", "holding_eur", "stockout_eur", "total_eur",
               "service_level", "stockout_units", "demand_units", "stockout_rate"]


def kpi_table(mape: DataFrame, breakdown: DataFrame, service: DataFrame,
              stockout: DataFrame, threshold: float = 0.30) -> DataFrame:
    """The named KPIs as (metric, value) rows, all always present."""
    acc = a.accuracy_summary(mape, threshold)
    cost = {c: breakdown.where(F.col("component") == c).select("eur").scalar()
            for c in ("purchase", "fixed", "holding", "stockout", "total")}
    row = acc.select(
        F.col("mean_mape"), F.col("median_mape"),
        F.col("n_above").alias("n_products_above"), F.col("n_products").alias("n_products_scored"),
        *[cost[c].alias(f"{c}_eur") for c in cost],
        service.where(F.col("product_id").isNull()).select("service_level").scalar()
        .alias("service_level"),
        stockout.select("stockout_units").scalar().alias("stockout_units"),
        stockout.select("demand_units").scalar().alias("demand_units"),
        stockout.select("stockout_rate").scalar().alias("stockout_rate"))
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
        for k in KPI_METRICS])).alias("x")).select("x.*")


def write_plan_reports(ws: Workspace, orders: DataFrame, stock: DataFrame, forecast: DataFrame,
                       mape: DataFrame, master: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Write the cost breakdown, purchase and supplier summaries, service
    level and the KPI table; returns the written KPI table."""
    breakdown = ws.write(r.cost_breakdown(orders, stock, master, suppliers), "cost_breakdown")
    service = ws.write(r.service_level(stock, forecast), "service_level")
    stockout = ws.write(r.stockout_rate(stock, forecast), "stockout_rate")
    ws.write(r.purchase_summary(orders), "purchase_summary")
    ws.write(r.supplier_utilization(orders), "supplier_utilization")
    return ws.write(kpi_table(mape, breakdown, service, stockout), "kpi_report")


def kpi_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """KPI report of the plan under review: accuracy of the saved quantile
    forecasts, cost components, service level and stockout rate."""
    fi = ForecastInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "kpi-report")
    return write_plan_reports(ws, fi.raw.planned_orders, fi.raw.planned_stock,
                              fi.raw.weekly_forecast, fi.mape, fi.master, fi.raw.suppliers)


def planning_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end planning: clean inputs, forecast demand and safety stock,
    solve the capacitated plan, and write orders, stock and the KPI report.

    Returns the KPI report of the new plan, with the plan's status as an
    extra ``plan_status`` column.
    """
    pi = PlanInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "planning-run")
    ws.write(pi.daily, "daily_demand")
    ws.write(pi.master, "products")
    ws.write(pi.offers, "offers")
    run = run_forecast(pi, ws)
    result, plan = solve_plan(spark, pi, run.weekly, ws)
    view = plan_view(spark, result, plan)
    if plan is None:
        return view
    orders = p.purchase_lines(plan)
    stock = p.stock_lines(plan)
    scores = spark.read.parquet(ws.table_path("holdout_scores"))
    kpis = write_plan_reports(ws, orders, stock, run.weekly, a.product_mape(scores),
                              pi.master, pi.raw.suppliers)
    return kpis.withColumn("plan_status", F.lit(result.status))


def diagnostics_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every diagnostic table (features, seasonality, accuracy, spend,
    warehouse use, stock cover) and return an index of table name and rows."""
    fi = ForecastInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "diagnostics")
    daily = ws.write(fi.daily, "daily_demand")
    master = ws.write(fi.master, "products")
    features = ws.write(f.feature_table(daily), "features")
    weekly = ws.write(v.weekly_demand(daily, master), "weekly_demand")
    scores = ws.write(a.holdout_scores(daily, fi.raw.quantile_forecasts), "holdout_scores")
    mape = ws.write(a.product_mape(scores), "product_mape")
    orders, stock = fi.raw.planned_orders, fi.raw.planned_stock
    avg_weekly = ws.write(fi.avg_weekly, "avg_weekly_demand")
    capacity = ws.write(fi.capacity(), "warehouse_capacity")
    tables = {
        "normalized_features": f.normalized_features(features),
        "feature_histograms": f.feature_histograms(features, master),
        "demand_box_stats": v.demand_box_stats(weekly),
        "weekday_seasonality": v.weekday_seasonality(daily, master),
        "monthly_seasonality": v.monthly_seasonality(daily, master),
        "mape_by_category": a.mape_by_category(mape, master),
        "representative_backtest": a.representative_backtest(mape, master, scores),
        "quantile_coverage": a.quantile_coverage(scores, master),
        "spend_pivot": r.spend_pivot(orders, fi.raw.suppliers),
        "category_spend": r.category_spend(orders, master),
        "cost_shares": r.cost_shares(r.cost_breakdown(orders, stock, master, fi.raw.suppliers)),
        "warehouse_utilization": r.warehouse_utilization(stock, master, capacity),
        "stock_coverage": s.stock_coverage(master, fi.raw.weekly_forecast, avg_weekly),
    }
    counts = [(name, ws.write(df, name).count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table string, n_rows bigint")
