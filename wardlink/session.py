"""Spark session settings and shared-folder helpers for the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# splits skewed partitions at run time, and the session clock is UTC so that
# file arrival days do not depend on the machine.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wardlink", conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, staging and resumable outputs.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). A
    session with a local master and no such setting gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="wardlink-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for this job")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one run's intermediate data."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared folder and read them back: later jobs use them without making them again."""
    path = new_scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
