"""Streaming ingestion: split into batches, stopped and restarted, the
result equals the batch cleaning of the whole table."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from restock.functions.columns import week_start
from restock.plans import streams
from restock.plans.accuracy_sql import FORECAST_MONITOR_SQL
from restock.plans.inputs import Inputs
from restock.streaming.demand_stream import DemandStream, run_ingest
from tests.oracle import compare, duck


def _split(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by("recorded_at")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dest, f"demand_history-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_stream_restart_equals_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    inp = Inputs(spark, base)
    staged = tmp_path / "all"
    staged.mkdir()
    _split(os.path.join(base, "demand_history.parquet"), str(staged), 6)
    live = tmp_path / "live"
    live.mkdir()
    files = sorted(os.listdir(staged))
    for name in files[:3]:
        os.link(staged / name, live / name)
    root = str(tmp_path / "stream")
    products = inp.raw.products
    partial = run_ingest(spark, str(live), products, root, "day", max_files_per_trigger=1)
    assert partial.count() > 0
    for name in files[3:]:
        os.link(staged / name, live / name)
    final = run_ingest(spark, str(live), products, root, "day", max_files_per_trigger=2)
    want = inp.daily
    assert final.exceptAll(want).count() == 0 and want.exceptAll(final).count() == 0
    quarantine = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantine.count() == inp.raw.demand_history.where(
        F.col("demand").isNull() | ~F.upper(F.trim("product_id")).isin(
            [r[0] for r in products.select("product_id").collect()])).count()


def test_weekly_stream_equals_batch(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    inp = Inputs(spark, base)
    staged = tmp_path / "in"
    staged.mkdir()
    _split(os.path.join(base, "demand_history.parquet"), str(staged), 4)
    root = str(tmp_path / "stream")
    weekly = run_ingest(spark, str(staged), inp.raw.products, root, "week", max_files_per_trigger=1)
    want = (inp.daily.groupBy("product_id", week_start("date").alias("week"))
            .agg(F.sum("demand").cast("bigint").alias("demand")))
    assert weekly.exceptAll(want).count() == 0 and want.exceptAll(weekly).count() == 0


def test_stream_reads_a_folder_table(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for table in ("demand_history", "products"):
        spark.read.parquet(f"{base}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got, want = streams.demand_ingest_stream(spark, str(tmp_path)), Inputs(spark, base).daily
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_monitor_after_restarts_and_repeated_batches(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    inp = Inputs(spark, base)
    staged, live = tmp_path / "all", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    _split(os.path.join(base, "demand_history.parquet"), str(staged), 3)
    root = str(tmp_path / "stream")
    given = dict(root=root, products=inp.raw.products, forecasts=inp.raw.quantile_forecasts)
    for name in sorted(os.listdir(staged)):
        os.link(staged / name, live / name)
        monitor = run_ingest(spark, str(live), grain="monitor", **given)
    assert compare(monitor, duck(base), FORECAST_MONITOR_SQL) is None
    # the last batch once more, as after a stop before its end was noted
    stream = DemandStream(spark, **given)
    stream.update(spark.read.parquet(str(live / name)), 2)
    assert compare(stream.monitor(), duck(base), FORECAST_MONITOR_SQL) is None
    assert stream.daily().exceptAll(inp.daily).isEmpty() and inp.daily.exceptAll(stream.daily()).isEmpty()


def test_a_batch_writes_only_the_days_it_touches(spark, tmp_path):
    columns = "date date, product_id string, location_id bigint, demand bigint, recorded_at timestamp"
    stream = DemandStream(spark, str(tmp_path), spark.createDataFrame([("P1",)], "product_id string"))
    first = [("2025-01-31", "P1", 1, 5, "2025-02-01"), ("2025-01-31", "P1", 2, 2, "2025-02-01"),
             ("2025-02-01", "P1", 1, 1, "2025-02-02"), ("2025-03-03", "P1", 1, 4, "2025-03-04")]
    correction = [("2025-01-31", " p1", 1, 7, "2025-03-05"), ("2025-01-31", "P1", 2, 9, "2025-01-31")]
    for number, rows in enumerate((first, correction)):
        batch = spark.createDataFrame(rows, "date string, product_id string, location_id bigint, demand bigint, at string")
        stream.update(batch.selectExpr("date(date) date", "product_id", "location_id", "demand",
                                       "timestamp(at) recorded_at").to(spark.createDataFrame([], columns).schema), number)
    written = spark.read.parquet(str(tmp_path / "daily")).where("batch_id = 1").collect()
    assert [(str(r.date), r.demand) for r in written] == [("2025-01-31", 9)]
    assert {str(r.week): r.demand for r in stream.weekly().collect() if r.demand} == {"2025-01-27": 10, "2025-03-03": 4}


def test_a_first_load_shuffles_its_reports_once(spark, tmp_path, monkeypatch):
    stream = DemandStream(spark, str(tmp_path), spark.createDataFrame([("P1",), ("P2",)], "product_id string"))
    plans, append = {}, stream._append

    def note_plan(rows, table, batch_id, *partition_by):
        plans[table, batch_id] = rows._jdf.queryExecution().optimizedPlan().toString()
        append(rows, table, batch_id, *partition_by)

    monkeypatch.setattr(stream, "_append", note_plan)
    # Friday and Saturday of one week, in two months
    for number, day in enumerate(("2025-01-31", "2025-02-01")):
        stream.update(spark.sql(f"""select date('{day}') date, 'P' || (1 + id % 2) product_id, id location_id, id demand,
                                    timestamp('{day}') recorded_at from range(6)"""), number)
    for table in ("daily", "weekly"):
        assert "parquet" not in plans[table, 0]           # added up from the batch, not from the log
    assert "parquet" in plans["weekly", 1]
    assert {(r.product_id, str(r.week), r.demand) for r in stream.weekly().collect()} == {
        ("P1", "2025-01-27", 12), ("P2", "2025-01-27", 18)}
