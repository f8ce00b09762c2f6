"""Landed samples rolled up to one row per series and hour.

The stored table only grows. A series' hour can only gain samples, so of several
stored rows for one the row with the most samples is current. Late samples add such a
row, and a rerun adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.timefmt import HOUR_US, utc_day

KEY = ["metric", "labels", "hour"]
ROLLUP_SCHEMA = (
    "metric string, labels array<struct<name:string,value:string>>, hour timestamp, samples bigint, finite bigint, min_value double, "
    "max_value double, sum_value double, first_ts timestamp, last_ts timestamp, last_value double, day date"
)
COLUMNS = [c.split()[0] for c in ROLLUP_SCHEMA.split(", ")][:-1]


def hourly_rollup(landed: DataFrame) -> DataFrame:
    """One row per series and hour, the hour named by its end, from samples that are already clean and distinct."""
    us = F.unix_micros("ts")
    hour = F.timestamp_micros(us + F.pmod(-us, F.lit(HOUR_US)))
    value = F.when(F.abs("value") < float("inf"), F.col("value"))
    return landed.withColumn("hour", hour).groupBy(*KEY).agg(
        F.count("*").alias("samples"),
        F.count(value).alias("finite"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("sum_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.struct("ts", "value"))["value"].alias("last_value"),
    )


def read_rollup(spark: SparkSession, path: str, written_once: bool = False) -> DataFrame:
    """The current row of every series and hour stored at path; a table written_once holds no others."""
    if written_once:
        return spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*COLUMNS)
    figures = [c for c in COLUMNS if c not in KEY]
    newest = F.max(F.struct(*figures)).alias("newest")  # samples come first
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path).groupBy(*KEY).agg(newest).select(*KEY, "newest.*")


def update_rollup(spark: SparkSession, rolled: DataFrame, path: str) -> None:
    """Add the rows that are new at path or have gained samples, partitioned by metric and day."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        stored = spark.read.schema(ROLLUP_SCHEMA).parquet(path).select(*KEY, "samples")
        rolled = rolled.join(stored, [*KEY, "samples"], "left_anti")
    rows = rolled.withColumn("day", utc_day("hour"))
    rows.hint("rebalance", F.col("metric"), F.col("day")).write.mode("append").partitionBy("metric", "day").parquet(path)
