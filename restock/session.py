"""Session settings and the shared folder that jobs write to.

Jobs that persist tables (feature tables, trained models, plans, quarantine
rows) write below one root folder.  On a cluster that folder must be shared by
all executors, so it is taken from ``spark.checkpoint.dir``, which the cluster
names.  Each job run writes into a fresh ``run-*`` subfolder and never deletes
or overwrites anything it did not make itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings the jobs are tuned for.  ``build_session`` applies them;
#: on a managed cluster set them in the cluster configuration instead.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "restock", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local session gets a fresh temporary folder
    (and the checkpoint directory is set to it); a cluster session raises,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="restock-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


class Workspace:
    """A fresh output folder for one job run.

    ``write`` stores a DataFrame as Parquet and returns it read back, which
    also cuts its lineage: a lost executor then only recomputes from the
    written files, not from the raw inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run"):
        self.spark = spark
        base = root or shared_root(spark)
        self.path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")

    def table_path(self, table: str) -> str:
        return os.path.join(self.path, table)

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        path = self.table_path(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)
