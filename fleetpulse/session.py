"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock, adaptive execution with skew
# handling, and ANSI arithmetic (the code uses try_ functions where a
# failure must become null instead).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetpulse", extra=None):
    """A session for command-line runs and tests, with the job settings applied."""
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from spark.checkpoint.dir.

    Only a local session without one (a local run or a test) gets a fresh
    private folder; on a cluster the setting is required, since executors
    cannot share a machine-local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster (e.g. on HDFS or S3)")
    path = tempfile.mkdtemp(prefix="fleetpulse-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def ensure_utc(spark: SparkSession) -> None:
    """Date formatting and parsing below assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder's path under the checkpoint folder, for what one run writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fleetpulse-{label}-{uuid.uuid4().hex}"


def add_missing(df, path: str) -> None:
    """Append to the table at path the rows of df that it lacks, so that a rerun adds nothing."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        df = df.exceptAll(spark.read.schema(df.schema).parquet(path))
    df.write.mode("append").parquet(path)


def materialize(df, label: str = "stage"):
    """Write df once to a fresh folder under the checkpoint dir and read it back.

    Used where one intermediate feeds many branches: every branch then scans
    the same durable files, the intermediate is computed exactly once, and
    a lost executor costs a re-read rather than a recomputation from the raw
    feed. The folder is new for each call, so nothing existing is replaced.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
