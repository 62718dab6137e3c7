"""Weekly replanning: stock balances, and orders keep to the offers."""

import glob

import pandas as pd
import pytest

from restock.plans import replanning


def test_weeks_balance(spark, sf0001, tmp_path):
    got = replanning.rolling_horizon_run(spark, sf0001, str(tmp_path)).toPandas().sort_values(["product_id", "week"])
    assert not got.duplicated(["product_id", "week"]).any() and got.groupby("product_id").week.count().nunique() == 1
    assert got.week.max() == 13
    assert (got.closing - (got.opening + got.ordered + got.lost - got.demand)).abs().max() < 1e-6
    assert (got.lost - (got.demand - got.opening - got.ordered).clip(lower=0)).abs().max() < 1e-6
    later = got[got.week > 1]
    assert (later.opening.to_numpy() == got.groupby("product_id").closing.shift()[got.week > 1].to_numpy()).all()

    run, = glob.glob(f"{tmp_path}/rolling-horizon-*")
    orders, offers = (pd.read_parquet(f"{run}/{table}") for table in ("orders", "offers"))
    orders["week"] = orders.week.astype(int)
    joined = orders.merge(offers, on=["product_id", "supplier_id"])
    assert len(joined) == len(orders) > 0 and (joined.units >= joined.moq - 1e-9).all()
    cost = (joined.buy_cost + joined.var_logistics_cost) * joined.units + joined.fixed_cost
    assert cost.sum() == pytest.approx(got.order_cost.sum())
    realized = pd.read_parquet(f"{run}/realized_cost").iloc[0]
    assert realized.purchase + realized.fixed == pytest.approx(got.order_cost.sum())
    # actual demand is met from stock most of the time, as safety stock is kept
    assert got.lost.sum() < 0.1 * got.demand.sum()
