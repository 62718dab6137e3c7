"""Demand tables kept current while sales reports stream in.

Sales reports arrive in batches of any size, and a later report for the same
product, location and day replaces the earlier one.  Every batch

* sets aside unknown ids and null demand,
* appends its newest report per product, day and location to a change log,
* and writes new totals for the days (and weeks) that it touches, from the
  log's months that hold them, so a correction replaces what the old report
  had added.  Other days are not read or written.  Where these months have no
  earlier reports, as in a first load, only the batch itself is added up.

The log is the only state.  It lies in the shared folder and not in the
memory of executors, and no watermark drops late reports.  Readers take the
newest total of each day.  A batch that is run again after a restart appends
the same rows under the same batch id, which changes no result.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from restock.functions.columns import normalized_id, week_start
from restock.operators.accuracy import forecast_monitor
from restock.sources.cleaning import REPORT_KEY, known_products, latest_by_key, zero_fill
from restock.sources.tables import SCHEMAS

#: Tables below the root folder, each with one subfolder for each batch.
TABLES = {
    "changes": "product_id string, date date, location_id bigint, recorded_at timestamp, demand bigint",
    "daily": "product_id string, date date, demand bigint",
    "weekly": "product_id string, week date, demand bigint",
    "spans": "product_id string, first_day date, last_day date",
    "monitor": "product_id string, n_days bigint, bias double, mape double, alert boolean",
}


class DemandStream:
    """The tables below ``root`` that a stream of reports keeps current.

    With ``forecasts`` (daily quantiles), the error of the median forecast per
    product is kept, too.
    """

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, forecasts: DataFrame | None = None):
        self.spark, self.root, self.products, self.forecasts = spark, root, products, forecasts

    def _append(self, rows: DataFrame, table: str, batch_id: int, *partition_by: str) -> None:
        rows.write.mode("append").partitionBy(*partition_by).parquet(f"{self.root}/{table}/batch_id={batch_id}")

    def _read(self, table: str) -> DataFrame:
        partitions = "batch_id bigint" + (", month date" if table == "changes" else "")
        return self.spark.read.schema(f"{TABLES[table]}, {partitions}").parquet(f"{self.root}/{table}")

    def _newest(self, table: str, *key: str, value: str = "demand") -> DataFrame:
        return self._read(table).groupBy(*key).agg(F.max_by(value, "batch_id").alias(value))

    def _set_aside(self, reports: DataFrame, batch_id: int) -> None:
        """Write reports that cannot be used; of a batch run again, the last ``attempt`` counts."""
        # kept, so that their number is known before the join: if they are few, the reports need no shuffle
        unknown = reports.select("product_id").distinct().join(
            known_products(self.products), "product_id", "left_anti").persist()
        unknown.count()
        rejected = reports.join(unknown.withColumn("unknown", F.lit(True)), "product_id", "left").where(
            "unknown or demand is null")
        reason = F.when(F.col("unknown"), "unknown_product").otherwise("null_demand")
        rejected.withColumn("reason", reason).drop("unknown").write.parquet(
            f"{self.root}/quarantine/batch_id={batch_id}/attempt={time.time_ns()}")
        unknown.unpersist()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Bring all tables up to date with one batch of raw reports."""
        reports = batch.withColumn("product_id", normalized_id("product_id")).persist()
        self._set_aside(reports, batch_id)
        # few reports are corrections, so reducing them before the shuffle would only make its rows longer;
        # dealt by week, they need no other shuffle to be added up by day and week
        usable = reports.where("demand is not null").withColumn("week", week_start("date")).repartition("product_id", "week")
        newest = latest_by_key(usable.groupBy("week", *REPORT_KEY)).join(
            known_products(self.products), "product_id", "left_semi").persist()
        self._append(newest.select(*REPORT_KEY, "recorded_at", "demand", F.trunc("date", "month").alias("month")),
                     "changes", batch_id, "month")
        reports.unpersist()

        in_touched_weeks = (F.trunc(day, "month") for day in ("date", "week", F.date_add("week", 6)))
        months = {month for row in newest.select(*in_touched_weeks).distinct().collect() for month in row}
        log = self._read("changes").where(F.col("month").isin(months))
        total = F.sum("demand").alias("demand")
        if log.where(F.col("batch_id") != batch_id).isEmpty():
            self._append(newest.groupBy("product_id", "week", "date").agg(total).drop("week"), "daily", batch_id)
            self._append(newest.groupBy("product_id", "week").agg(total), "weekly", batch_id)
        else:
            days, weeks = (newest.select("product_id", part).distinct() for part in ("date", "week"))
            current = latest_by_key(log.join(days, ["product_id", "date"], "left_semi").groupBy(*REPORT_KEY))
            self._append(current.groupBy("product_id", "date").agg(total), "daily", batch_id)
            self._append(self._newest("daily", "product_id", "date").where(F.trunc("date", "month").isin(months)).groupBy(
                "product_id", week_start("date").alias("week")).agg(total).join(
                weeks, ["product_id", "week"], "left_semi"), "weekly", batch_id)
        self._append(newest.groupBy("product_id").agg(F.min("date").alias("first_day"), F.max("date").alias("last_day")),
                     "spans", batch_id)
        newest.unpersist()
        if self.forecasts is not None:
            self._append(self._monitor(), "monitor", batch_id)

    def _monitor(self) -> DataFrame:
        """Error of the median forecast over the last three months, which alone are read."""
        spans = self._read("spans").groupBy("product_id").agg(F.min("first_day").alias("first_day"))
        last_day = self._read("spans").agg(F.max("last_day")).first()[0]
        recent = (F.col("date") > F.add_months(F.lit(last_day), -3)) & (F.col("date") <= F.lit(last_day))
        demand = self._read("daily").where(recent).groupBy("product_id", "date").agg(
            F.max_by("demand", "batch_id").alias("demand"))
        scores = self.forecasts.where(recent).join(spans, "product_id").where("date >= first_day").join(
            demand, ["product_id", "date"], "left").withColumn("demand", F.coalesce("demand", F.lit(0)))
        return forecast_monitor(scores)

    def start(self, source: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Follow the Parquet files of ``source``, a folder or path pattern, resuming after the last finished batch.

        With ``available_now`` the query processes what is there and stops;
        otherwise it looks for new files every few seconds until stopped.
        """
        for table in ("daily", "weekly", "spans", "monitor"):          # so that they can be read before the first report
            self._append(self.spark.createDataFrame([], TABLES[table]), table, -1)
        reader = self.spark.readStream.schema(SCHEMAS["demand_history"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(source).writeStream.foreachBatch(self.update).option(
            "checkpointLocation", f"{self.root}/_checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()

    def daily(self) -> DataFrame:
        """Demand per product and day, 0 for days without a report since the product's first."""
        return zero_fill(self._newest("daily", "product_id", "date"))

    def weekly(self) -> DataFrame:
        """Demand per product and Monday-to-Sunday week, 0 for weeks without a report since the product's first."""
        sums = self._newest("weekly", "product_id", "week").withColumnRenamed("week", "date")
        return zero_fill(sums, step_days=7).withColumnRenamed("date", "week")

    def monitor(self) -> DataFrame:
        """Error of the median forecast per product as of the last batch."""
        columns = ["n_days", "bias", "mape", "alert"]
        newest = self._read("monitor").withColumn("row", F.struct(*columns))
        return newest.groupBy("product_id").agg(F.max_by("row", "batch_id").alias("row")).select(
            "product_id", *(f"row.{c}" for c in columns))


def run_ingest(spark: SparkSession, source: str, products: DataFrame, root: str, grain: str = "day",
               max_files_per_trigger: int | None = None, forecasts: DataFrame | None = None) -> DataFrame:
    """Process all new reports of ``source`` and return the current table: by ``day`` or ``week``, or ``monitor``."""
    stream = DemandStream(spark, root, products, forecasts)
    stream.start(source, max_files_per_trigger).awaitTermination()
    return {"day": stream.daily, "week": stream.weekly, "monitor": stream.monitor}[grain]()
