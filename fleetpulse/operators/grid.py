"""Step grid, instant reads and hourly slices.

A range query evaluates each series at every step t (a multiple of `step`
seconds since the epoch): the series' value at t is its latest sample with
ts in (t - lookback, t], the larger value winning on equal ts. Rather than a
range join between steps and samples, each sample is sent to the steps it can
reach, i.e. the multiples of `step` in [ts, ts + lookback), and one
aggregation per (series, t) keeps the latest. With lookback <= step a sample
reaches at most one step, so no row is multiplied at all.

All arithmetic is on integer microseconds. The aggregation key always
contains t, so a cluster that sends a large share of all rows still spreads
over many shuffle partitions, and partial aggregation drops repeated rows
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.labels import clean_labels
from fleetpulse.functions.timefmt import DAY_US, HOUR_US, MICROS, utc_datetime, utc_day, utc_micros

# Report ends, each a midnight UTC: as epoch microseconds, or as a table of report_end_us.
Ends = Sequence[int] | DataFrame

# Up to this many tasks, Spark's default, a shuffle is written without sorting its rows in memory.
UNSORTED_SHUFFLE = 200


def reach_steps(ts_us: Column, step: int, lookback: int) -> Column:
    """Array of the grid steps (micros) whose lookback window holds ts_us.

    Step t holds ts when t - lookback < ts <= t, i.e. t in [ts, ts + lookback).
    """
    step_us, look_us = step * MICROS, lookback * MICROS
    first = ceil_step(ts_us, step_us)
    if lookback <= step:
        return F.when(first < ts_us + F.lit(look_us), F.array(first)).otherwise(F.array().cast("array<bigint>"))
    upper = ts_us + F.lit(look_us - 1)
    last = upper - F.pmod(upper, F.lit(step_us))
    return F.when(first <= last, F.sequence(first, last, F.lit(step_us).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def ceil_step(ts_us: Column, step_us: int) -> Column:
    """First multiple of step_us at or after ts_us, exact on longs."""
    return ts_us + F.pmod(-ts_us, F.lit(step_us))


def idiv(num: Column, den: int) -> Column:
    """floor(num / den) for longs, exact: the dividend is made a multiple first."""
    return ((num - F.pmod(num, F.lit(den))) / F.lit(den)).cast("long")


def samples_between(samples: DataFrame, metrics: Sequence[str] | None, lo_us: int, hi_us: int) -> DataFrame:
    """Samples of the given metrics with lo_us < ts <= hi_us.

    The metric and time filters are plain column predicates so they reach the
    Parquet scan as pushed filters; on a landed table (partitioned by metric and
    day) they also prune partitions.
    """
    df = samples
    if metrics is not None:
        df = df.filter(F.col("metric").isin(list(metrics)))
    if "day" in df.columns:
        # A landed table is partitioned by UTC day of ts: prune to the span's days.
        df = df.filter(F.col("day").between(F.lit(utc_datetime(lo_us).date()), F.lit(utc_datetime(hi_us).date())))
    return df.filter((F.col("ts") > F.lit(utc_datetime(lo_us))) & (F.col("ts") <= F.lit(utc_datetime(hi_us))))


def prepare_samples(samples: DataFrame, metrics: Sequence[str] | None, lo_us: int, hi_us: int) -> DataFrame:
    """As samples_between, with cleaned labels and the time in microseconds."""
    return samples_between(samples, metrics, lo_us, hi_us).select(
        "metric",
        clean_labels("labels").alias("labels"),
        F.unix_micros("ts").alias("ts_us"),
        "value",
    )


def latest_per_step(df: DataFrame, keys: Sequence[str], step: int, lookback: int) -> DataFrame:
    """Aggregate prepared samples to one value per (keys..., t_us).

    The value is the sample with the latest ts in the step's lookback window,
    the larger value on equal ts; repeated rows collapse. Rows are shuffled
    once on (keys, t_us); the two aggregations after it (largest value per
    exact ts, then the value at the latest ts) both run as hash aggregates
    on that partitioning without another exchange.
    """
    stepped = df.select(*keys, "ts_us", "value", F.explode(reach_steps(F.col("ts_us"), step, lookback)).alias("t_us"))
    return latest_by_ts(stepped, [*keys, "t_us"])


def latest_by_ts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of `keys`: ts_us and value of the latest sample, larger value on ties.

    The number of tasks is set, since adaptive execution would merge them by their
    compressed size, and labels take some 30 times as much in an aggregation's memory.
    A session with few shuffle partitions may still read a large feed, so they only raise it.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), UNSORTED_SHUFFLE)
    per_ts = df.repartition(tasks, *keys).groupBy(*keys, "ts_us").agg(F.max("value").alias("value"))
    return per_ts.groupBy(*keys).agg(
        F.max("ts_us").alias("ts_us"), F.max_by("value", "ts_us").alias("value")
    )


def step_grid(
    samples: DataFrame,
    start,
    end,
    step: int = 300,
    lookback: int = 300,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Every series resampled onto the steps in (start, end].

    Returns metric, labels (sorted, empty values dropped), t, value: one row
    per series and step at which it has a sample in the lookback window.
    """
    lo, hi = utc_micros(start), utc_micros(end)
    df = prepare_samples(samples, metrics, lo - lookback * MICROS, hi)
    g = latest_per_step(df, ["metric", "labels"], step, lookback)
    g = g.filter((F.col("t_us") > F.lit(lo)) & (F.col("t_us") <= F.lit(hi)))
    return g.select("metric", "labels", F.timestamp_micros("t_us").alias("t"), "value")


def grid_us(
    samples: DataFrame,
    lo_us: int,
    hi_us: int,
    step: int,
    lookback: int,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """As step_grid, keeping t_us and ts_us as epoch microseconds."""
    df = prepare_samples(samples, metrics, lo_us - lookback * MICROS, hi_us)
    g = latest_per_step(df, ["metric", "labels"], step, lookback)
    return g.filter((F.col("t_us") > F.lit(lo_us)) & (F.col("t_us") <= F.lit(hi_us)))


def instant_read(samples: DataFrame, t, offset: int = 0, lookback: int = 300, metrics=None) -> DataFrame:
    """Each series' latest sample with ts in (t - offset - lookback, t - offset].

    Returns metric, labels, ts, value; the larger value wins on equal ts.
    """
    at = utc_micros(t) - offset * MICROS
    df = prepare_samples(samples, metrics, at - lookback * MICROS, at)
    r = latest_by_ts(df, ["metric", "labels"])
    return r.select("metric", "labels", F.timestamp_micros("ts_us").alias("ts"), "value")


def ends_table(spark: SparkSession, ends: Ends) -> DataFrame:
    """The distinct report ends as a table of report_end_us."""
    if not isinstance(ends, DataFrame):
        ends = spark.createDataFrame([(int(e),) for e in ends], "report_end_us long")
    return ends.select("report_end_us").distinct()


def covered_days(ends: DataFrame, span_us: int) -> DataFrame:
    """(day, report_end_us) for every UTC day that the span before a report end touches.

    Report ends are midnights, so the calendar bounds this table: a few rows for
    each day, small enough to send to every task.
    """
    end = F.col("report_end_us")
    days = F.sequence(idiv(end - F.lit(span_us), DAY_US), idiv(end, DAY_US))
    return F.broadcast(ends.select(end, F.explode(days).alias("day")).withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))))


def assign_hours(df: DataFrame, ends: Ends, hours: int, t_col: str = "t_us") -> DataFrame:
    """Attach report_end_us and hour to each step row.

    Hour x of report end T holds the steps t with T - (x+1)h < t <= T - xh.
    A step belongs to every report end whose span covers it, so overlapping
    report ends are each complete. Many report ends are joined by the day, whatever their number.
    """
    span = hours * HOUR_US
    t, end = F.col(t_col), F.col("report_end_us")
    if not isinstance(ends, DataFrame) and len(ends) == 1:
        e = int(ends[0])
        out = df.filter((t > F.lit(e - span)) & (t <= F.lit(e))).withColumn("report_end_us", F.lit(e).cast("long"))
    else:
        days = covered_days(ends_table(df.sparkSession, ends), span).withColumnRenamed("day", "end_day")
        same = (utc_day(F.timestamp_micros(t)) == F.col("end_day")) & (t > end - F.lit(span)) & (t <= end)
        out = df.join(days, same).drop("end_day")
    return out.withColumn("hour", idiv(end - t, HOUR_US).cast("int"))


def span_bounds(ends: Ends, hours: int) -> tuple[int, int]:
    """Smallest and largest step bound over all report ends: (lo, hi]; (0, 0] without any."""
    if isinstance(ends, DataFrame):
        first, last = ends.agg(F.min("report_end_us"), F.max("report_end_us")).first()
    else:
        first, last = min(ends, default=None), max(ends, default=None)
    return (0, 0) if first is None else (first - hours * HOUR_US, last)


def within_spans(samples: DataFrame, ends: Ends, span_us: int) -> DataFrame:
    """Samples in the span before any report end, so that what lies between distant ones is never shuffled.

    On a landed table the days asked for also prune its partitions.
    """
    if not isinstance(ends, DataFrame):
        known = sorted(set(ends))
        if all(b - a <= span_us for a, b in zip(known, known[1:])):
            return samples
    days = covered_days(ends_table(samples.sparkSession, ends), span_us).withColumnRenamed("day", "end_day")
    ts, end = F.unix_micros("ts"), F.col("report_end_us")
    day = F.col("day") if "day" in samples.columns else utc_day("ts")
    return samples.join(days, (day == F.col("end_day")) & (ts > end - F.lit(span_us)) & (ts <= end), "left_semi")
