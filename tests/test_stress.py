"""Lost sales of a plan against a long random simulation."""

import numpy as np
import pytest

from restock.operators.stress import plan_stress_test


def test_against_simulated_demand(spark):
    rng = np.random.default_rng(5)
    stocks, orders, forecast = {}, [], []
    for i in range(25):
        product, mean = f"P{i}", float(rng.choice([0, 1, 20, 5000]))
        stocks[product] = float(round(mean * rng.choice([0, 0.5, 1.2, 3])))
        for t in range(1, 6):
            if rng.random() < 0.5:
                orders += [(product, "S1", t, mean * float(rng.choice([0.5, 1, 2]))), (product, "S2", t, 1.0)]
            if rng.random() < 0.9:
                forecast.append((product, t, mean * float(rng.uniform(0.5, 1.5)), max(mean, 1) * float(rng.choice([0.001, 0.3, 1]))))
    master = spark.createDataFrame(list(stocks.items()), "product_id string, initial_stock double")
    got = {(r.product_id, r.period_t): r for r in plan_stress_test(
        spark.createDataFrame(orders + [("unknown", "S1", 1, 3.0)], "product_id string, supplier_id string, period_t int, units double"),
        spark.createDataFrame(forecast, "product_id string, period_t int, demand_hat double, sigma double"), master).collect()}
    assert set(got) == {row[:2] for row in forecast}
    given = {row[:2]: row[2:] for row in forecast}
    for product, initial in stocks.items():
        left, supply, variance = np.full(200_000, initial), initial, 0.0
        for t in range(1, 6):
            units = sum(row[3] for row in orders if (row[0], row[2]) == (product, t))
            left, supply = left + units, supply + units
            if (product, t) not in given:
                continue
            mean, sigma = given[product, t]
            demand = np.maximum(rng.normal(mean, sigma, len(left)), 0)
            lost, variance = np.maximum(demand - left, 0), variance + sigma ** 2
            row = got[product, t]
            assert row.supply == pytest.approx(supply)
            assert row.stockout_prob == pytest.approx((lost > 0).mean(), abs=0.01)
            assert row.mean_lost == pytest.approx(lost.mean(), abs=0.001 + 0.02 * variance ** 0.5)
            left = np.maximum(left - demand, 0)
