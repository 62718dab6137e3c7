"""Risk of running short when a purchase plan meets uncertain demand.

The stock left after each period is carried on as a distribution: equally
likely amounts, which every period's orders raise and every outcome of its
demand lowers.  Chance and size of lost sales then follow from the normal
distribution for each amount, without drawing random demand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Equally likely amounts of stock, and outcomes of demand, that are followed.
OUTCOMES = 128
_erfc = np.frompyfunc(math.erfc, 1, 1)


def _standard_outcomes(n: int) -> np.ndarray:
    """Means of the ``n`` equally likely parts of the standard normal distribution."""
    normal = NormalDist()
    density = np.array([0.0, *(normal.pdf(normal.inv_cdf(i / n)) for i in range(1, n)), 0.0])
    return n * (density[:-1] - density[1:])


def lost_sales(stock: np.ndarray, mean: float, sigma: float) -> tuple[float, float]:
    """Probability that normal demand exceeds the stock, and the expected excess, over equally likely amounts."""
    if sigma <= 0:
        return float((mean > stock).mean()), float(np.maximum(mean - stock, 0).mean())
    z = (stock - mean) / sigma
    more = _erfc(z / math.sqrt(2)).astype(float) / 2
    density = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return float(more.mean()), float(np.maximum(sigma * density - (stock - mean) * more, 0).mean())


def plan_stress_test(orders: DataFrame, forecast: DataFrame, master: DataFrame) -> DataFrame:
    """Chance and size of lost sales per product and period if ``orders`` are carried out.

    Demand of a forecast row is normal with mean ``demand_hat`` and deviation
    ``sigma``, at least 0, and independent of other rows.  Orders arrive before
    the demand of their period; sales beyond the stock are lost, and what is
    left carries on.  Periods without a forecast row have no demand.  Columns:
    product_id, period_t, supply (initial stock and all units ordered so far),
    stockout_prob, mean_lost.
    """
    outcomes = _standard_outcomes(OUTCOMES)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                supply, stock = row["initial_stock"], np.array([row["initial_stock"]])
                for period in row["periods"]:
                    supply, stock = supply + period["units"], stock + period["units"]
                    if period["demand_hat"] is None:
                        continue
                    found.append((row["product_id"], period["period_t"], supply,
                                  *lost_sales(stock, period["demand_hat"], period["sigma"])))
                    demand = np.maximum(period["demand_hat"] + period["sigma"] * outcomes, 0)
                    left = np.sort(np.maximum(stock[:, None] - demand, 0), axis=None)
                    stock = left.reshape(OUTCOMES, -1).mean(axis=1)
            if found:
                yield pa.record_batch([pa.array(column) for column in zip(*found)], [
                    "product_id", "period_t", "supply", "stockout_prob", "mean_lost"]).cast(pa.schema([
                        ("product_id", pa.string()), ("period_t", pa.int32()), ("supply", pa.float64()),
                        ("stockout_prob", pa.float64()), ("mean_lost", pa.float64())]))

    arrivals = orders.groupBy("product_id", "period_t").agg(F.sum("units").alias("units"))
    periods = forecast.select("product_id", "period_t", "demand_hat", "sigma").join(
        arrivals, ["product_id", "period_t"], "full").groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(
            "period_t", F.coalesce("units", F.lit(0.0)).alias("units"), "demand_hat", "sigma"))).alias("periods"))
    return periods.join(master.select("product_id", "initial_stock"), "product_id").mapInArrow(
        follow, "product_id string, period_t int, supply double, stockout_prob double, mean_lost double")
