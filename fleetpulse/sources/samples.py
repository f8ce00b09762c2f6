"""Telemetry tables with declared schemas.

Reading with an explicit schema keeps the job independent of whatever a
file's footer infers, and lets Spark prune columns and push filters on
`metric` and `ts` into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABELS_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", LABELS_TYPE),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received", T.TimestampType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType()),
        T.StructField("report_end", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("date_arg", T.StringType()),
        T.StructField("save_arg", T.StringType()),
    ]
)


def table_path(base: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    direct = os.path.join(base, f"{name}.parquet")
    return direct


def read_samples(spark: SparkSession, base: str) -> DataFrame:
    """The raw sample feed: metric, labels, ts, value, received."""
    return spark.read.schema(SAMPLES_SCHEMA).parquet(table_path(base, "samples"))


def read_responses(spark: SparkSession, base: str) -> DataFrame:
    """Saved query response bodies, one row per request made."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(base, "responses"))


def read_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requested report runs with their raw arguments."""
    return spark.read.schema(REQUESTS_SCHEMA).parquet(table_path(base, "report_requests"))


def read_history_text(spark: SparkSession, base: str) -> DataFrame:
    """Kept report history as text cells, in stored order."""
    from fleetpulse.config import REPORT_NAMES

    schema = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_NAMES])
    return spark.read.schema(schema).parquet(table_path(base, "report_history"))


def read_saved_reports(spark: SparkSession, base: str) -> DataFrame:
    """Weekly report rows as they were saved: report_id, saved_at and the text cells."""
    from fleetpulse.config import REPORT_NAMES

    schema = T.StructType([T.StructField("report_id", T.LongType()), T.StructField("saved_at", T.TimestampType()),
                           *[T.StructField(c, T.StringType()) for c in REPORT_NAMES]])
    return spark.read.schema(schema).parquet(table_path(base, "saved_reports"))


def scan_metric(samples: DataFrame, metric: str, start, end) -> DataFrame:
    """Samples of one metric with start < ts <= end, as plain predicates the scan can push down."""
    from pyspark.sql import functions as F

    from fleetpulse.functions.timefmt import utc_datetime, utc_micros

    lo, hi = utc_datetime(utc_micros(start)), utc_datetime(utc_micros(end))
    return samples.filter((F.col("metric") == metric) & (F.col("ts") > F.lit(lo)) & (F.col("ts") <= F.lit(hi)))
