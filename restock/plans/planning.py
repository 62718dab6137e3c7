"""Planning jobs: order candidates, requirements, feasibility under the
warehouse limit, least-cost plans, and reports on a given purchase plan
(``planned_orders`` with its ``planned_stock``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators import plan_reports as r
from restock.operators import planning as p
from restock.operators import stress
from restock.plans.inputs import Inputs
from restock.session import Workspace
from restock.sources.cleaning import usable_reports


class PlanInputs(Inputs):
    """Inputs plus the saved forecast and the plan under review."""

    @property
    def forecast(self) -> DataFrame:
        return self.raw.weekly_forecast

    @property
    def orders(self) -> DataFrame:
        return self.raw.planned_orders

    @property
    def stock(self) -> DataFrame:
        return self.raw.planned_stock


# ------------------------------------------------------------ plan reports

def cost_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plan cost by component, fixed cost once per supplier and period."""
    pi = PlanInputs(spark, base_dir)
    return r.cost_breakdown(pi.orders, pi.stock, pi.master, pi.raw.suppliers)


def cost_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase, holding and fixed cost as shares of their sum."""
    pi = PlanInputs(spark, base_dir)
    return r.cost_shares(r.cost_breakdown(pi.orders, pi.stock, pi.master, pi.raw.suppliers))


def plan_objective(spark: SparkSession, base_dir: str) -> DataFrame:
    """The planner's objective terms of the plan, fixed cost per line."""
    pi = PlanInputs(spark, base_dir)
    return r.plan_objective(pi.orders, pi.stock, pi.master, pi.raw.suppliers)


def service_level(spark: SparkSession, base_dir: str, tol: float = 0.5) -> DataFrame:
    """Share of periods whose ending stock reaches the safety stock."""
    pi = PlanInputs(spark, base_dir)
    return r.service_level(pi.stock, pi.forecast, tol)


def low_service_products(spark: SparkSession, base_dir: str, target: float = 0.90) -> DataFrame:
    """Products whose planned service level is below the target."""
    pi = PlanInputs(spark, base_dir)
    return r.low_service_products(r.service_level(pi.stock, pi.forecast), target)


def stockout_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned shortfall units against forecast demand."""
    pi = PlanInputs(spark, base_dir)
    return r.stockout_rate(pi.stock, pi.forecast)


def purchase_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products, units and cost per supplier and period."""
    return r.purchase_summary(PlanInputs(spark, base_dir).orders)


def supplier_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active periods and spend per supplier."""
    return r.supplier_utilization(PlanInputs(spark, base_dir).orders)


def category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and share of spend per product category."""
    pi = PlanInputs(spark, base_dir)
    return r.category_spend(pi.orders, pi.master)


def spend_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per period and supplier, zero-filled, with products per period."""
    pi = PlanInputs(spark, base_dir)
    return r.spend_pivot(pi.orders, pi.raw.suppliers)


def supplier_minimums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order value per supplier and period against its minimum order."""
    pi = PlanInputs(spark, base_dir)
    return r.supplier_minimums(pi.orders, pi.raw.suppliers)


def warehouse_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock volume per period and category and share of the limit."""
    pi = PlanInputs(spark, base_dir)
    return r.warehouse_utilization(pi.stock, pi.master, pi.capacity())


def plan_feasibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of each planning constraint by the plan under review."""
    pi = PlanInputs(spark, base_dir)
    return r.plan_feasibility(pi.orders, pi.stock, pi.forecast, pi.offers, pi.master,
                              pi.capacity(), p.line_cap(pi.forecast))


def purchase_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the plan under review into orders that can be sent, checked against
    each supplier's minimum.  Writes the orders, and apart from them the lines
    that no current offer covers."""
    pi = PlanInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "purchase-orders")
    last_day = usable_reports(pi.raw.demand_history, pi.raw.products).agg(F.max("date")).scalar()
    offers = ws.write(pi.offers, "offers")
    ws.write(pi.orders.where(F.col("units") > 0).join(offers, ["product_id", "supplier_id"], "left_anti"), "lines_without_offer")
    return ws.write(r.purchase_orders(pi.orders, offers, pi.raw.suppliers, F.date_add(last_day, 1)), "purchase_orders")


def plan_stress_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance and size of lost sales if the plan under review meets demand as
    uncertain as the forecast says."""
    pi = PlanInputs(spark, base_dir)
    return stress.plan_stress_test(pi.orders, pi.forecast, pi.master)


# ------------------------------------------------------------ planning

def order_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every allowed order line with its costs, MOQ and cap."""
    pi = PlanInputs(spark, base_dir)
    return p.order_candidates(pi.forecast, pi.offers, pi.master, pi.raw.suppliers)


def net_requirements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative supply each product needs by each period."""
    pi = PlanInputs(spark, base_dir)
    return p.net_requirements(pi.forecast, pi.master)


def capacity_feasibility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least possible stock volume per period against the warehouse limit."""
    pi = PlanInputs(spark, base_dir)
    return p.capacity_feasibility(p.net_requirements(pi.forecast, pi.master), pi.master,
                                  pi.capacity())


def lot_sizing_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least cost per product ignoring the shared warehouse limit."""
    pi = PlanInputs(spark, base_dir)
    problems = p.planning_problems(pi.forecast, pi.offers, pi.master, pi.raw.suppliers)
    return p.lot_sizing_cost(problems)


def supplier_outage(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the loss of each supplier would add to the cost of its products."""
    pi = PlanInputs(spark, base_dir)
    problems = p.planning_problems(pi.forecast, pi.offers, pi.master, pi.raw.suppliers)
    return p.supplier_outage(problems, pi.raw.suppliers)


def solve_plan(spark: SparkSession, pi: PlanInputs, forecast: DataFrame, ws: Workspace):
    """Solve the capacitated plan for ``forecast``; writes the problems, the
    purchase plan, the stock plan, a one-row summary and the per-pass trace
    of capacity prices into ``ws``."""
    problems = ws.write(p.planning_problems(forecast, pi.offers, pi.master, pi.raw.suppliers),
                        "planning_problems")
    capacity = pi.capacity()
    cap_m3 = float(capacity.first()["capacity_m3"])
    least = {row["period_t"]: float(row["least_volume_m3"]) for row in
             p.capacity_feasibility(p.net_requirements(forecast, pi.master), pi.master, capacity)
             .collect()}
    result = p.capacitated_plan(problems, cap_m3, least)
    ws.write(result.summary(spark), "plan_summary")
    ws.write(result.trace_frame(spark), "plan_trace")
    if result.plan is None:
        return result, None
    plan = ws.write(result.plan, "plan_rows")
    ws.write(p.purchase_lines(plan), "purchase_plan")
    ws.write(p.stock_lines(plan), "stock_plan")
    return result, plan


def capacitated_plan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least-cost purchase and stock plan within the warehouse limit for the
    saved weekly forecast.  One row per planned product and period: the
    chosen supplier (null when nothing is bought, several joined by commas
    where one may not deliver enough), units and order cost,
    ending stock, shortfall, and the plan's status."""
    pi = PlanInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "capacitated-plan")
    result, plan = solve_plan(spark, pi, pi.forecast, ws)
    return plan_view(spark, result, plan)


def plan_view(spark: SparkSession, result, plan: DataFrame | None) -> DataFrame:
    schema = ("product_id string, period_t int, supplier_id string, units double, "
              "order_cost double, ending_stock double, stockout double, status string")
    if plan is None:
        return spark.createDataFrame([], schema).unionByName(
            spark.createDataFrame([(None, None, None, None, None, None, None, result.status)], schema))
    lines = F.filter("lines", lambda line: line.units > 1e-4)

    def total(value) -> Column:
        return F.round(F.aggregate(lines, F.lit(0.0), lambda so_far, line: so_far + value(line)), 2)

    return plan.select(
        "product_id", "period_t",
        F.when(F.size(lines) > 0, F.array_join(lines.supplier_id, ",")).alias("supplier_id"),
        total(lambda line: line.units).alias("units"),
        total(lambda line: (line.buy_cost_per_unit + line.var_cost_per_unit) * line.units).alias("order_cost"),
        "ending_stock", F.round("shortfall", 4).alias("stockout"),
        F.lit(result.status).alias("status"))


def plan_vs_review(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Solve the capacitated plan for the saved forecast and compare it with
    the plan under review, per product and period: units, order cost, ending
    stock and shortfall of both plans and their differences.  Writes the new
    plan and the comparison."""
    pi = PlanInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "plan-vs-review")
    result, plan = solve_plan(spark, pi, pi.forecast, ws)
    new_plan = ws.write(plan_view(spark, result, plan).where(F.col("product_id").isNotNull()),
                        "new_plan")
    return ws.write(r.plan_comparison(new_plan, pi.orders, pi.stock), "plan_vs_review")


def lagrangian_trace(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Solve the capacitated plan for the saved forecast and return how it got
    there: per set of prices tried and period, the capacity price, the stored
    volume against the limit, the plan's cost, and the best lower bound and best
    feasible cost so far.  The last row's bound and feasible cost give the
    reported gap."""
    pi = PlanInputs(spark, base_dir)
    ws = Workspace(spark, out_dir, "lagrangian-trace")
    solve_plan(spark, pi, pi.forecast, ws)
    return spark.read.parquet(ws.table_path("plan_trace"))
