import os

import pytest
from pyspark.sql import functions as F

from restock.plans import ingest
from restock.plans import ingest_sql as q
from restock.sources import cleaning as c
from tests.oracle import compare, duck

CASES = [
    (ingest.demand_ingest, q.DAILY_DEMAND_SQL),
    (ingest.demand_quality_report, q.DEMAND_QUALITY_SQL),
    (ingest.product_master_load, q.PRODUCT_MASTER_SQL),
    (ingest.offer_upsert, q.CURRENT_OFFERS_SQL),
    (ingest.unforecastable_products, q.UNFORECASTABLE_PRODUCTS_SQL),
    (ingest.dataset_summary, q.DATASET_SUMMARY_SQL),
    (ingest.product_lead_time, q.PRODUCT_LEAD_TIME_SQL),
    (ingest.avg_weekly_demand, q.AVG_WEEKLY_DEMAND_SQL),
    (ingest.warehouse_capacity, q.WAREHOUSE_CAPACITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert compare(job(spark, base), duck(base), sql) is None


def test_latest_report_key_against_brute_force(spark):
    """The packed (recorded_at, demand) key picks the same report as sorting
    the pairs: ties at one instant, extreme demands and times before 1970."""
    import datetime as dt


    t = dt.datetime
    # Made-up reports for the test; each key (product, date, location) is a case.
    rows = [
        ("P1", dt.date(2025, 1, 1), 1, 5, t(2025, 1, 2, 8)),
        ("P1", dt.date(2025, 1, 1), 1, 9, t(2025, 1, 2, 8)),        # tie: larger demand wins
        ("P1", dt.date(2025, 1, 1), 1, 99, t(2025, 1, 2, 7)),       # older, larger: loses
        ("P1", dt.date(2025, 1, 1), 2, -4, t(2025, 1, 3)),          # negative demand
        ("P1", dt.date(2025, 1, 1), 2, -7, t(2025, 1, 3)),
        ("P2", dt.date(1969, 12, 31), 1, 2**63 - 1, t(1969, 12, 31, 23)),  # before 1970
        ("P2", dt.date(1969, 12, 31), 1, -2**63, t(1969, 12, 31, 23)),
        ("P2", dt.date(1969, 12, 31), 1, 0, t(1969, 12, 30)),
        (" p3 ", dt.date(2025, 6, 1), 7, 3, t(2025, 6, 2, 0, 0, 0, 1)),
        ("P3", dt.date(2025, 6, 1), 7, 1, t(2025, 6, 2)),
        ("P3", dt.date(2025, 6, 1), 7, None, t(2025, 6, 9)),        # null demand: dropped
    ]
    reports = spark.createDataFrame(
        rows, "product_id string, date date, location_id bigint, demand bigint, "
              "recorded_at timestamp")
    got = sorted(tuple(r) for r in c.latest_reports(reports).collect())
    best = {}
    for pid, day, loc, demand, rec in rows:
        if demand is None:
            continue
        key = (pid.strip().upper(), day, loc)
        best[key] = max(best.get(key, (rec, demand)), (rec, demand))
    want = sorted((k[0], k[1], k[2], v[0], v[1]) for k, v in best.items())
    assert got == want


def test_zero_fill_needs_no_join(spark):
    kept = spark.createDataFrame([("A", "2025-01-01", 4), ("A", "2025-01-04", None), ("B", "2025-01-05", 2)],
                                 "product_id string, date string, demand bigint").withColumn("date", F.to_date("date"))
    filled = c.zero_fill(kept)
    assert "Join" not in filled._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.product_id, r.date.day, r.demand) for r in filled.collect()) == [
        ("A", 1, 4), ("A", 2, 0), ("A", 3, 0), ("A", 4, 0), ("A", 5, 0), ("B", 5, 2)]
