"""Weekly replanning, replayed over past demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import planning as p
from restock.operators import safety as s
from restock.plans.inputs import Inputs
from restock.session import Workspace


def _planned_weeks(inp: Inputs, products: DataFrame, first_day, n_weeks: int) -> DataFrame:
    """Forecast demand and safety stock of every product and week; 0 demand where the forecast has no rows."""
    week = (F.floor(F.datediff("date", F.lit(first_day)) / 7) + 1).cast("int")
    rollup = s.weekly_rollup(inp.raw.quantile_forecasts.withColumn("period_t", week).where(
        F.col("period_t").between(1, n_weeks)))
    every = products.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(n_weeks))).alias("period_t"))
    filled = every.join(rollup, ["product_id", "period_t"], "left").na.fill({"demand_hat": 0.0, "sigma": s.SIGMA_FLOOR})
    return s.safety_stock(filled, None, inp.lead_times)


def rolling_horizon_run(spark: SparkSession, base_dir: str, out_dir: str | None = None, horizon: int = 4,
                        tol_gap: float = 0.01) -> DataFrame:
    """Stock and cost that weekly replanning would have given over the last three months.

    Before each week, its demand and that of the following ones is planned from
    the stock at hand within the warehouse limit; only the first week's orders
    are placed, then actual demand is met as far as stock goes.  Each plan
    starts from the capacity prices of the one before.  Returns one row per
    product and week, and writes the plans and orders of each week and the
    realized cost by component.
    """
    inp = Inputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "rolling-horizon")
    first_day, n_weeks = inp.daily.agg(F.max("date").alias("last")).select(
        F.date_add(F.add_months("last", -3), 1).alias("first"), "last").select(
        "first", F.floor((F.datediff("last", "first") + 1) / 7)).first()
    in_holdout = inp.raw.quantile_forecasts.where(F.col("date") >= F.lit(first_day)).join(
        inp.daily.agg(F.max("date").alias("last")), F.col("date") <= F.col("last"), "left_semi")
    products = ws.write(inp.master.join(in_holdout, "product_id", "left_semi"), "products")
    offers = ws.write(inp.offers, "offers")
    forecast = ws.write(_planned_weeks(inp, products, first_day, n_weeks + horizon - 1), "forecast")
    demand = ws.write(inp.daily.where(F.col("date") >= F.lit(first_day)).groupBy(
        "product_id", (F.floor(F.datediff("date", F.lit(first_day)) / 7) + 1).cast("int").alias("week")).agg(
        F.sum("demand").alias("demand")), "demand")
    capacity = ws.write(inp.capacity(), "warehouse_capacity")
    limit = capacity.first()["capacity_m3"]

    stock, prices = products.select("product_id", F.col("initial_stock").cast("double").alias("initial_stock")), None
    for week in range(1, n_weeks + 1):
        ahead = forecast.where(F.col("period_t").between(week, week + horizon - 1))
        now = products.drop("initial_stock").join(stock, "product_id")
        problems = ws.write(p.planning_problems(ahead, offers, now, inp.raw.suppliers), f"problems/week={week}")
        least = {row.period_t: row.least_volume_m3 for row in
                 p.capacity_feasibility(p.net_requirements(ahead, now), now, capacity).collect()}
        result = p.capacitated_plan(problems, {t: max(limit, volume) for t, volume in least.items()}, least, tol_gap, prices)
        plan, prices = ws.write(result.plan, f"plans/week={week}"), result.prices
        orders = ws.write(plan.where(F.col("period_t") == week).select("product_id", F.inline("lines")), f"orders/week={week}")
        stock = ws.write(_week_met(stock, orders, demand.where(F.col("week") == week)), f"stock/week={week}").select(
            "product_id", F.col("closing").alias("initial_stock"))

    weeks = spark.read.parquet(ws.table_path("stock"))
    ws.write(weeks.join(products, "product_id").agg(
        F.sum("purchase_cost").alias("purchase"), F.sum(F.col("order_cost") - F.col("purchase_cost")).alias("fixed"),
        F.sum(F.col("holding_cost") * F.col("closing")).alias("holding"),
        F.sum(F.col("stockout_penalty") * F.col("lost")).alias("stockout")), "realized_cost")
    return weeks.select("product_id", "week", "opening", "ordered", "demand", "lost", "closing", "order_cost")


def _week_met(stock: DataFrame, orders: DataFrame, demand: DataFrame) -> DataFrame:
    """Stock of every product after its orders arrived and its demand was met as far as possible."""
    purchase = F.sum((F.col("buy_cost_per_unit") + F.col("var_cost_per_unit")) * F.col("units"))
    bought = orders.groupBy("product_id").agg(
        F.sum("units").alias("ordered"), purchase.alias("purchase_cost"), (purchase + F.sum("fixed_cost")).alias("order_cost"))
    rows = stock.withColumnRenamed("initial_stock", "opening").join(bought, "product_id", "left").join(
        demand.select("product_id", "demand"), "product_id", "left").na.fill(0)
    available = F.col("opening") + F.col("ordered")
    return rows.withColumn("lost", F.greatest(F.col("demand") - available, F.lit(0.0))).withColumn(
        "closing", F.greatest(available - F.col("demand"), F.lit(0.0)))
