"""The ten hourly measures per cluster, for one or many report ends.

One aggregation turns the raw samples into the step grid (one row per series
and step); metrics whose values don't matter skip it. From there two shapes are offered:

* hourly_measures_long: every grid row is tagged with the measures it feeds
  and all ten come out of one chain of aggregations. Report jobs use this,
  so the feed is scanned and shuffled once however many metrics they read.
* hourly_measures: one DataFrame per set, each filtering the grid on its own
  metric, so a query that needs a single measure reads only that metric's
  rows from the scan.

Rows carry report_end_us and hour, so several weeks come out of one job.

Layouts of the sets:
  email_clusters     (M1) report_end_us, hour, _id, email_domain
  olm_operators      (M2) report_end_us, hour, _id, name, version
  olm_retired        (M3) report_end_us, hour, _id, name, version
  csv_operators      (M4) report_end_us, hour, _id, name
  retired_operators  (M5) report_end_us, hour, _id, name
  gauges                  report_end_us, measure, hour, _id, value
The long layout is report_end_us plus LONG_COLUMNS.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse import config as C
from fleetpulse.config import DEFAULT, GAUGES, ReportConfig
from fleetpulse.functions.labels import label_value
from fleetpulse.functions.patterns import full_match
from fleetpulse.functions.timefmt import DAY_US, HOUR_US, MICROS
from fleetpulse.operators.grid import (
    Ends,
    assign_hours,
    ceil_step,
    latest_by_ts,
    latest_per_step,
    prepare_samples,
    reach_steps,
    samples_between,
    span_bounds,
    within_spans,
)

# What tells which clusters and components exist; the other report metrics are gauges.
PRESENCE_METRICS = [C.SUBSCRIPTION, C.CSV_SUCCEEDED, C.CSV_ABNORMAL]
REPORT_METRICS = PRESENCE_METRICS + [m for m, _ in GAUGES.values()]

# Metrics of which only a sample's presence counts, whatever its value.
VALUELESS = [C.SUBSCRIPTION, C.CSV_ABNORMAL]

LONG_COLUMNS = ["measure", "hour", "_id", "email_domain", "name", "version", "value"]


def with_label_columns(df: DataFrame) -> DataFrame:
    """Add the labels the measures use as plain columns."""
    return df.select(
        "*",
        label_value("_id").alias("_id"),
        label_value("email_domain").alias("email_domain"),
        label_value("name").alias("name"),
        label_value("version").alias("version"),
        label_value("reason").alias("reason"),
    )


def healthy(value="value"):
    """Above zero; NaN is not healthy (Spark orders NaN above every number)."""
    v = F.col(value)
    return (v > F.lit(0.0)) & ~F.isnan(v)


def is_external(cfg: ReportConfig):
    return ~full_match("email_domain", cfg.internal_domains)


def is_platform(cfg: ReportConfig):
    return full_match("name", cfg.platform_names)


def is_package(cfg: ReportConfig):
    return F.col("name").isNotNull() & ~is_platform(cfg)


def is_retired(cfg: ReportConfig):
    return full_match("reason", cfg.retired_reasons)


def _last_values(samples: DataFrame, ends: Ends, cfg: ReportConfig, metrics: Sequence[str]) -> DataFrame:
    """Step grid of the metrics over every report end's span: metric, labels, t_us, ts_us, value."""
    lo, hi = span_bounds(ends, cfg.hours)
    near = within_spans(samples, ends, cfg.hours * HOUR_US + cfg.lookback * MICROS)
    df = prepare_samples(near, metrics, lo - cfg.lookback * MICROS, hi)
    return latest_per_step(df, ["metric", "labels"], cfg.step, cfg.lookback)


def _reached_steps(samples: DataFrame, ends: Ends, cfg: ReportConfig, metrics: Sequence[str]) -> DataFrame:
    """The steps that samples reach: metric, labels, t_us; a step may come more than once.

    A series has a value at a step exactly if some sample of it reaches the
    step, so where the value doesn't matter nothing needs to be shuffled by series.
    """
    lo, hi = span_bounds(ends, cfg.hours)
    look_us = cfg.lookback * MICROS
    df = samples_between(within_spans(samples, ends, cfg.hours * HOUR_US + look_us), metrics, lo - look_us, hi)
    return df.select("metric", "labels", F.explode(reach_steps(F.unix_micros("ts"), cfg.step, cfg.lookback)).alias("t_us"))


def report_grid(samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT, metrics=None) -> DataFrame:
    """Step grid of the report metrics over every report end's span.

    Columns: report_end_us, hour, metric, labels, t_us, ts_us, value, plus the
    label columns of with_label_columns.
    """
    grid = _last_values(samples, ends, cfg, metrics or REPORT_METRICS)
    return with_label_columns(assign_hours(grid, ends, cfg.hours))


def steps_seen(samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT, metrics=VALUELESS) -> DataFrame:
    """The steps that samples reach: as report_grid, but without values, and a step may come more than once."""
    return with_label_columns(assign_hours(_reached_steps(samples, ends, cfg, metrics), ends, cfg.hours))


@dataclass
class Measures:
    """The hourly sets one report is built from."""

    m1: DataFrame
    m2: DataFrame
    m3: DataFrame
    m4: DataFrame
    m5: DataFrame
    gauges: DataFrame


def gauge_means(grid: DataFrame) -> DataFrame:
    """Hourly mean of each cluster's per-step sum, for the five gauges.

    A NaN anywhere in the hour makes the mean NaN, which leaves as null;
    memory gauges are divided by 2^30 after averaging.
    """
    metric_to_measure = F.create_map(*[x for meas, (m, _) in GAUGES.items() for x in (F.lit(m), F.lit(meas))])
    divisor = F.create_map(*[x for meas, (_, d) in GAUGES.items() for x in (F.lit(meas), F.lit(d))])
    metrics = [m for m, _ in GAUGES.values()]
    per_step = (
        grid.filter(F.col("metric").isin(metrics))
        .groupBy("report_end_us", "metric", "hour", "_id", "t_us")
        .agg(F.sum("value").alias("v"))
    )
    hourly = per_step.groupBy("report_end_us", "metric", "hour", "_id").agg(F.avg("v").alias("v"))
    measure = metric_to_measure[F.col("metric")]
    value = F.col("v") / divisor[measure]
    return hourly.select(
        "report_end_us",
        measure.alias("measure"),
        "hour",
        "_id",
        F.when(~F.isnan(value), value).alias("value"),
    )


def measures_from_grid(grid: DataFrame, seen: DataFrame, cfg: ReportConfig = DEFAULT) -> Measures:
    k = ["report_end_us", "hour", "_id"]
    sub = seen.filter((F.col("metric") == C.SUBSCRIPTION) & is_external(cfg))
    succ = grid.filter(F.col("metric") == C.CSV_SUCCEEDED)
    abn = seen.filter((F.col("metric") == C.CSV_ABNORMAL) & is_retired(cfg))
    return Measures(
        m1=sub.select(*k, "email_domain").distinct(),
        m2=succ.filter(is_platform(cfg) & healthy()).select(*k, "name", "version").distinct(),
        m3=abn.filter(is_platform(cfg)).select(*k, "name", "version").distinct(),
        m4=succ.filter(is_package(cfg) & healthy()).select(*k, "name").distinct(),
        m5=abn.select(*k, "name").distinct(),
        gauges=gauge_means(grid),
    )


def measures_long(grid: DataFrame, cfg: ReportConfig = DEFAULT, at: Sequence[str] = ("report_end_us", "hour")) -> DataFrame:
    """All ten measures from one pass over the grid: the columns ``at``, which name an hour, and LONG_COLUMNS.

    Each grid row is tagged with the measures it feeds (a platform row that is
    retired feeds two), then one aggregation per level builds every measure:
    presence measures keep one row per key and hour, gauges sum per step and
    average per hour. Consumers that filter on `measure` stop at the tag
    generator, so they all share the single grid shuffle below it.
    """
    metric = F.col("metric")
    sub = metric == C.SUBSCRIPTION
    succ = metric == C.CSV_SUCCEEDED
    abn = (metric == C.CSV_ABNORMAL) & is_retired(cfg)
    metric_to_measure = F.create_map(*[x for meas, (m, _) in GAUGES.items() for x in (F.lit(m), F.lit(meas))])
    divisor = F.create_map(*[x for meas, (_, d) in GAUGES.items() for x in (F.lit(meas), F.lit(d))])
    tags = F.array(
        F.when(sub & is_external(cfg), F.lit("email_clusters")),
        F.when(succ & is_platform(cfg) & healthy(), F.lit("olm_operators")),
        F.when(abn & is_platform(cfg), F.lit("olm_retired")),
        F.when(succ & is_package(cfg) & healthy(), F.lit("csv_operators")),
        F.when(abn, F.lit("retired_operators")),
        metric_to_measure[metric],
    )
    # A plain explode followed by a null filter stays inside generated code.
    tagged = grid.select(*at, "_id", "email_domain", "name", "version", "t_us", "value",
                         F.explode(tags).alias("measure")).filter(F.col("measure").isNotNull())
    meas = F.col("measure")
    gauge = meas.isin(list(GAUGES))
    keyed = tagged.select(
        *at,
        "measure",
        "_id",
        F.when(meas == "email_clusters", F.col("email_domain")).alias("email_domain"),
        F.when(meas.isin("olm_operators", "olm_retired", "csv_operators", "retired_operators"),
               F.col("name")).alias("name"),
        F.when(meas.isin("olm_operators", "olm_retired"), F.col("version")).alias("version"),
        F.when(gauge, F.col("t_us")).alias("t_us"),
        F.when(gauge, F.col("value")).alias("value"),
    )
    keys = [*at, "measure", "_id", "email_domain", "name", "version"]
    per_step = keyed.groupBy(*keys, "t_us").agg(F.sum("value").alias("v"))
    hourly = per_step.groupBy(*keys).agg(F.avg("v").alias("v"))
    value = F.col("v") / divisor[meas]
    return hourly.select(*keys, F.when(~F.isnan(value), value).alias("value"))


def hourly_measures_long(
    samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT, metrics: Sequence[str] | None = None
) -> DataFrame:
    """The ten windowed hourly measures for each report end, in the long layout.

    With ``metrics``, only those are read, and only the measures that they feed have rows.
    """
    metrics = list(metrics or REPORT_METRICS)
    parts = []
    if valued := [m for m in metrics if m not in VALUELESS]:
        parts.append(_last_values(samples, ends, cfg, valued).select("metric", "labels", "t_us", "value"))
    if valueless := [m for m in metrics if m in VALUELESS]:
        parts.append(_reached_steps(samples, ends, cfg, valueless).withColumn("value", F.lit(None).cast("double")))
    steps = reduce(DataFrame.unionByName, parts)
    # Report ends are midnights, so their hours are those of the clock: each is worked out once, for all report ends.
    hours = measures_long(with_label_columns(steps).withColumn("hour_us", ceil_step(F.col("t_us"), HOUR_US)), cfg, ["hour_us"])
    return assign_hours(hours, ends, cfg.hours, "hour_us").select("report_end_us", *LONG_COLUMNS)


def hourly_measures(samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT) -> Measures:
    """The ten windowed hourly measures for each report end, as separate sets.

    Each set filters the grid on its own metric, so a query that needs one
    set reads only that metric's rows from the scan.
    """
    return measures_from_grid(report_grid(samples, ends, cfg), steps_seen(samples, ends, cfg), cfg)


def point_grid(samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each series' reading at the single instant of every hour, as fallback readings.

    The instant of hour x is T - 1s for x = 0 and T - x hours otherwise; each
    series contributes its latest sample in (instant - lookback, instant].
    Each sample can serve at most a few instants, found arithmetically, so
    this is again a generator plus one aggregation, not a join.
    """
    look_us = cfg.lookback * MICROS
    lo, hi = span_bounds(ends, cfg.hours)
    df = prepare_samples(samples, REPORT_METRICS, lo + HOUR_US - look_us, hi)
    # The instants that a sample can serve: full hours, and the last second of a day.
    ts, second = F.col("ts_us"), F.lit(MICROS)
    marks = [ceil_step(ts, HOUR_US) + F.lit(i * HOUR_US) for i in range(look_us // HOUR_US + 1)]
    marks += [ceil_step(ts + second, DAY_US) - second + F.lit(i * DAY_US) for i in range(look_us // DAY_US + 1)]
    instants = F.filter(F.array(*marks), lambda t: t < ts + F.lit(look_us))
    stepped = df.select("metric", "labels", "ts_us", "value", F.explode(instants).alias("t_us"))
    read = assign_hours(latest_by_ts(stepped, ["metric", "labels", "t_us"]), ends, cfg.hours)
    # Hour 0 is read in its last second, the others at their end.
    last = F.col("report_end_us") - second
    wanted = (F.col("t_us") == F.when(F.col("hour") == 0, last).otherwise(F.col("report_end_us") - F.col("hour") * F.lit(HOUR_US)))
    return with_label_columns(read.filter(wanted))


def gap_fill(window_long: DataFrame, point_long: DataFrame) -> DataFrame:
    """Windowed rows, plus point rows for (measure, hour) slices with no windowed row.

    Never fills per cluster: a slice with any windowed row keeps only those.
    The slice list is aggregated (tiny: measures x hours) before the anti join.
    """
    keys = ["report_end_us", "measure", "hour"]
    slices = window_long.select(*keys).distinct()
    fill = point_long.join(slices, keys, "left_anti")
    return window_long.withColumn("source", F.lit("window")).unionByName(fill.withColumn("source", F.lit("point")))


def series_presence(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """For each series and hour of the week, the number of steps with a value."""
    lo, hi = span_bounds([end_us], cfg.hours)
    df = prepare_samples(samples, None, lo - cfg.lookback * MICROS, hi)
    g = assign_hours(latest_per_step(df, ["metric", "labels"], cfg.step, cfg.lookback), [end_us], cfg.hours)
    return g.groupBy("metric", "labels", "hour").agg(F.count("*").alias("steps"))


def point_measures_long(samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The ten measures from the instant readings, in the long layout.

    The same tagging and aggregation as the windowed measures: with one
    instant per hour, a gauge's hourly value is the cluster's summed reading.
    """
    return measures_long(point_grid(samples, ends, cfg), cfg).select("report_end_us", *LONG_COLUMNS)
