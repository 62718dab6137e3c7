import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from restock.plans import forecasting as job
from restock.plans import forecasting_sql as q
from restock.plans.inputs import Inputs
from restock.session import Workspace
from tests.oracle import compare, duck


def test_formula_forecast_matches_recursive_sql(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert compare(job.formula_recursive_forecast(spark, base), duck(base),
                   q.FORMULA_RECURSIVE_FORECAST_SQL) is None


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, "sf0.01")
    inp = Inputs(spark, base)
    ws = Workspace(spark, str(tmp_path_factory.mktemp("model")), "t")
    run = job.run_forecast(inp, ws)
    return inp, ws, run


def test_forecast_run_rules(spark, trained):
    inp, _, run = trained
    weekly = run.weekly
    eligible = inp.avg_weekly.where(F.col("n_days") > 28).select("product_id")
    per = weekly.groupBy("product_id").agg(F.collect_set("period_t").alias("p"))
    assert per.count() == eligible.count()
    assert per.where(F.size("p") != 4).count() == 0
    assert weekly.join(eligible, "product_id", "left_anti").count() == 0
    bad = (weekly.join(inp.lead_times, "product_id")
           .where((F.col("demand_hat") < 0) | (F.col("sigma") < 0.01)
                  | (F.abs(F.col("safety_stock") - F.greatest(
                      1.645 * F.col("sigma") * F.sqrt("lead_time_weeks"), F.lit(0.0)))
                     > 1e-6 * F.greatest(F.abs("safety_stock"), F.lit(1.0)))))
    assert bad.count() == 0
