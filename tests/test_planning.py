import os

import pytest
from pyspark.sql import functions as F

from restock.plans import planning as job
from restock.plans import planning_sql as q
from tests.oracle import compare, duck

CASES = [
    (job.cost_breakdown, q.COST_BREAKDOWN_SQL),
    (job.cost_shares, q.COST_SHARES_SQL),
    (job.plan_objective, q.PLAN_OBJECTIVE_SQL),
    (job.service_level, q.SERVICE_LEVEL_SQL),
    (job.low_service_products, q.LOW_SERVICE_PRODUCTS_SQL),
    (job.stockout_rate, q.STOCKOUT_RATE_SQL),
    (job.purchase_summary, q.PURCHASE_SUMMARY_SQL),
    (job.supplier_utilization, q.SUPPLIER_UTILIZATION_SQL),
    (job.category_spend, q.CATEGORY_SPEND_SQL),
    (job.spend_pivot, q.SPEND_PIVOT_SQL),
    (job.supplier_minimums, q.SUPPLIER_MINIMUMS_SQL),
    (job.warehouse_utilization, q.WAREHOUSE_UTILIZATION_SQL),
    (job.plan_feasibility, q.PLAN_FEASIBILITY_SQL),
    (job.purchase_orders, q.PURCHASE_ORDERS_SQL),
    (job.order_candidates, q.ORDER_CANDIDATES_SQL),
    (job.net_requirements, q.NET_REQUIREMENTS_SQL),
    (job.capacity_feasibility, q.CAPACITY_FEASIBILITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, folder, fn, sql):
    base = os.path.join(data_root, folder)
    assert compare(fn(spark, base), duck(base), sql) is None


def test_capacitated_plan_is_feasible_and_bounded(spark, data_root, tmp_path):
    """Every returned plan passes the constraint checks, and its cost is at
    least its reported lower bound."""
    base = os.path.join(data_root, "sf0.001")
    pi = job.PlanInputs(spark, base)
    ws = job.Workspace(spark, str(tmp_path), "plan")
    result, plan = job.solve_plan(spark, pi, pi.forecast, ws)
    assert result.status in ("Optimal", "Feasible")
    assert result.objective >= result.bound - 1e-6
    cap = float(pi.capacity().first()["capacity_m3"])
    vols = plan.groupBy("period_t").agg(F.sum("volume").alias("v")).collect()
    assert all(r.v <= cap + 1e-6 for r in vols)
    stock = plan.join(pi.forecast, ["product_id", "period_t"]).where(
        F.col("ending_stock") < F.greatest("safety_stock", F.lit(0.0)) - 1e-6)
    assert stock.count() == 0
    n_products = pi.forecast.join(pi.master, "product_id", "left_semi") \
        .select("product_id").distinct().count()
    assert plan.select("product_id").distinct().count() == n_products

    # The trace has every period in every pass, its bound never falls, its
    # best feasible cost never rises, and its last pass gives the result.
    trace = spark.read.parquet(ws.table_path("plan_trace")).toPandas()
    periods = set(pi.forecast.select("period_t").distinct().toPandas()["period_t"])
    assert trace["pass"].nunique() == result.iterations
    assert all(set(g["period_t"]) == periods for _, g in trace.groupby("pass"))
    per_pass = trace.groupby("pass").first().sort_index()
    assert per_pass["best_bound"].dropna().is_monotonic_increasing
    assert per_pass["best_feasible_cost"].dropna().is_monotonic_decreasing
    last = per_pass.iloc[-1]
    assert abs(last["best_bound"] - result.bound) <= 1e-6 * max(1.0, abs(result.bound))
    assert abs(last["best_feasible_cost"] - result.objective) <= 1e-6 * max(1.0, result.objective)


def test_plan_comparison_against_brute_force(spark):
    """Small plans built here, with a product only in one plan, a period with
    two review suppliers, and a review period without a stock row."""
    from restock.operators.plan_reports import plan_comparison

    new = spark.createDataFrame(
        [("A", 1, "S1", 10.0, 100.0, 5.0, 0.0), ("A", 2, None, 0.0, 0.0, 1.0, 0.0),
         ("B", 1, "S2", 4.0, 40.0, 0.0, 2.5)],
        "product_id string, period_t int, supplier_id string, units double, "
        "order_cost double, ending_stock double, stockout double")
    orders = spark.createDataFrame(
        [("A", "S1", 1, 6.0, 9.0, 1.0, 60.0), ("A", "S3", 1, 2.0, 9.5, 1.0, 21.0),
         ("C", "S1", 3, 7.0, 3.0, 0.5, 24.5)],
        "product_id string, supplier_id string, period_t int, units double, "
        "buy_cost_per_unit double, var_cost_per_unit double, order_cost double")
    stock = spark.createDataFrame(
        [("A", 1, 3.0, 0.0), ("A", 2, 0.0, 1.0), ("B", 1, 0.0, 0.0)],
        "product_id string, period_t int, ending_stock double, stockout double")
    got = {(r["product_id"], r["period_t"]): r.asDict()
           for r in plan_comparison(new, orders, stock).collect()}

    keys = {(r[0], r[1]) for r in new.collect()} | {(r[0], r[2]) for r in orders.collect()} \
        | {(r[0], r[1]) for r in stock.collect()}
    assert set(got) == keys
    new_rows = {(r[0], r[1]): r for r in new.collect()}
    stock_rows = {(r[0], r[1]): r for r in stock.collect()}
    for key in keys:
        g = got[key]
        lines = [r for r in orders.collect() if (r[0], r[2]) == key]
        n = new_rows.get(key)
        s = stock_rows.get(key)
        assert g["review_units"] == sum(r[3] for r in lines)
        assert g["review_order_cost"] == sum(r[6] for r in lines)
        assert g["review_n_suppliers"] == len({r[1] for r in lines})
        assert g["new_units"] == (n[3] if n else 0.0)
        assert g["units_diff"] == g["new_units"] - g["review_units"]
        assert g["order_cost_diff"] == g["new_order_cost"] - g["review_order_cost"]
        assert g["new_ending_stock"] == (n[5] if n else None)
        assert g["review_ending_stock"] == (s[2] if s else None)
        if n and s:
            assert g["ending_stock_diff"] == n[5] - s[2]
        else:
            assert g["ending_stock_diff"] is None


def test_plan_vs_review_keeps_the_review_plan_whole(spark, data_root, tmp_path):
    import pandas as pd

    base = os.path.join(data_root, "sf0.001")
    got = job.plan_vs_review(spark, base, out_dir=str(tmp_path)).toPandas()
    assert not got.duplicated(["product_id", "period_t"]).any()
    orders = pd.read_parquet(os.path.join(base, "planned_orders.parquet"))
    stock = pd.read_parquet(os.path.join(base, "planned_stock.parquet"))
    want = orders.groupby(["product_id", "period_t"])[["units", "order_cost"]].sum()
    have = got.set_index(["product_id", "period_t"])
    joined = want.join(have, how="left")
    assert (joined["review_units"] - joined["units"]).abs().max() < 1e-6
    assert (joined["review_order_cost"] - joined["order_cost"]).abs().max() < 1e-6
    assert abs(got["review_units"].sum() - orders["units"].sum()) < 1e-6
    st = stock.set_index(["product_id", "period_t"]).join(have, how="left")
    assert (st["review_ending_stock"] - st["ending_stock"]).abs().max() < 1e-9
