import os

import pytest
from pyspark.sql import functions as F

from restock.operators import demand_views as v
from restock.operators import features as f
from restock.operators.features import feature_table
from restock.plans import demand
from restock.plans import demand_sql as q
from tests.oracle import compare, duck

CASES = [
    (demand.feature_build, q.FEATURE_TABLE_SQL),
    (demand.normalized_features, q.NORMALIZED_FEATURES_SQL),
    (demand.feature_histograms, q.FEATURE_HISTOGRAMS_SQL),
    (demand.weekly_demand, q.WEEKLY_DEMAND_SQL),
    (demand.demand_box_stats, q.DEMAND_BOX_STATS_SQL),
    (demand.weekday_seasonality, q.WEEKDAY_SEASONALITY_SQL),
    (demand.monthly_seasonality, q.MONTHLY_SEASONALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert compare(job(spark, base), duck(base), sql) is None


def test_feature_worked_example(spark):
    rows = [("P001", f"2025-01-{d:02d}", d) for d in range(1, 31)]
    daily = spark.createDataFrame(rows, "product_id string, date string, demand bigint") \
        .withColumn("date", F.to_date("date"))
    out = feature_table(daily).orderBy("date").collect()
    assert len(out) == 2
    r = out[0]
    assert r.demand == 29 and (r.lag_7, r.lag_14, r.lag_28) == (22, 15, 1)
    assert r.rolling_mean_7 == pytest.approx(25) and r.rolling_mean_28 == pytest.approx(14.5)
    assert r.rolling_std_7 == pytest.approx(2.160247, abs=1e-6)
    assert r.rolling_std_28 == pytest.approx(8.225975, abs=1e-6)
    assert r.product_code == 1
    short = daily.where(F.col("demand") <= 28)
    assert feature_table(short).count() == 0


def test_approximate_views_within_bounds(spark, data_root):
    base = os.path.join(data_root, "odd")
    con = duck(base)
    got = {r.product_id: r for r in demand.approx_active_locations(spark, base).collect()}
    exact = dict(con.sql("""
        SELECT upper(trim(product_id)), count(DISTINCT location_id) FROM demand_history
        WHERE demand IS NOT NULL AND upper(trim(product_id)) IN (SELECT product_id FROM products)
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for pid, n in exact.items():
        assert abs(got[pid].n_locations - n) <= round(0.05 * n)
    weekly = {}
    for r in demand.weekly_demand(spark, base).collect():
        weekly.setdefault(r.category, []).append(r.demand)
    for r in demand.approx_weekly_demand_quartiles(spark, base).collect():
        vals = sorted(weekly[r.category])
        n = len(vals)
        assert r.n_weeks == n
        for p, val in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == val]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_box_rank_is_distributed_and_exact(spark):
    rows = [(f"P{i:03d}", "c" if i % 2 else "d", float(i % 7), d) for i in range(60) for d in range(3)]
    weekly = spark.createDataFrame(rows, "product_id string, category string, demand double, k int")
    out = v.demand_box_stats(weekly.repartition(5)).collect()
    by_cat = {}
    for r in out:
        by_cat.setdefault(r.category, []).append(r)
    for rs in by_cat.values():
        rs.sort(key=lambda r: (r.median, r.product_id))
        assert [r.median_rank for r in rs] == list(range(1, len(rs) + 1))


def test_histograms_compute_the_features_once_more_only(spark):
    days = spark.sql("select 'P1' product_id, explode(sequence(date'2025-01-01', date'2025-03-01')) date, 3L demand")
    features = feature_table(days)
    made = f.feature_histograms(features, spark.sql("select 'P1' product_id, 'industrial' category"))

    def windows(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")

    assert 0 < windows(made) <= windows(features)
    assert made.where("feature = 'month'").agg(F.sum("n")).first()[0] == features.count()


def test_each_task_sketches_its_own_products(spark):
    reports = spark.sql("select concat('p', id % 3) product_id, id % 7 location_id, 1L demand from range(210)")
    found = v.approx_active_locations(reports, spark.sql("select explode(array('P0', 'P1')) product_id"))
    plan = found._jdf.queryExecution().executedPlan().toString()      # the last step comes first
    assert "approx_count_distinct" not in plan[plan.index("REPARTITION_BY_NUM"):]
    assert sorted(map(tuple, found.collect())) == [("P0", 7, 70), ("P1", 7, 70)]


@pytest.mark.parametrize("job", [demand.normalized_features, demand.feature_build])
def test_features_follow_from_the_daily_sums(spark, tmp_path, job, monkeypatch):
    spark.sql("""select 'P1' product_id, explode(sequence(date'2025-01-01', date'2025-02-28', interval 2 day)) date,
                 1L location_id, timestamp'2025-04-01' recorded_at, 3L demand""").write.parquet(f"{tmp_path}/demand_history.parquet")
    spark.sql("select 'P1' product_id").write.parquet(f"{tmp_path}/products.parquet")
    read, features = [], f.feature_table
    monkeypatch.setattr(f, "feature_table", lambda daily: read.extend(daily.inputFiles()) or features(daily))
    assert job(spark, str(tmp_path)).count() == 59 - 28
    assert {os.path.basename(os.path.dirname(path)) for path in read} == {"daily_sums"}
