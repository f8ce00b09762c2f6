"""Step-level analyses: conditions tested at every grid step, counted over trailing windows.

For report end T the instants are e_x = T - x hours, x = 0..hours-1, and an
analysis with a W-hour window counts the steps t with e_x - W h < t <= e_x.
Writing q = floor((T - t) / 1h), step t is inside the windows of
x = q - W + 1 .. q.

What holds at which steps is kept as a bitmap: one number per hour q and key, with
a bit for each step of the hour. "At the same step" is then a bitwise and, "unless" an
and-not, and metrics meet once per cluster and hour instead of once per step. Only rows
with a bit left are exploded into the at most W instants they count for.

Where a metric's values matter, its series are resampled first. Where only presence
counts, the steps that its samples reach say everything.

Label equality across series follows series matching: an absent label
equals an absent label, so _id and version comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse import config as C
from fleetpulse.config import DEFAULT, ReportConfig
from fleetpulse.functions.labels import labels_text
from fleetpulse.functions.timefmt import HOUR_US, MICROS
from fleetpulse.operators.grid import grid_us, idiv, latest_by_ts, prepare_samples, reach_steps
from fleetpulse.plans.measures import healthy, is_external, is_package, is_platform, is_retired, with_label_columns
from fleetpulse.session import materialize

GIB = C.GIB
BITS = 60  # steps in one bitmap; an hour of shorter steps has several
CLUSTER = ["q", "part", "_id"]


# ---------------------------------------------------------------- steps and bitmaps


def step_frame(samples: DataFrame, end_us: int, hours: int, window_h: int, valued: Sequence[str], present: Sequence[str] = (),
               cfg: ReportConfig = DEFAULT, step: int | None = None) -> DataFrame:
    """The steps at which series have a value, for every step any instant's window needs.

    Columns: metric, labels, t_us, value (null for the metrics ``present``, whose rows may
    repeat), q, part, bit, and the label columns. part and bit place the step in its hour.
    """
    step = step or cfg.step
    lo = end_us - (hours - 1 + window_h) * HOUR_US
    parts = []
    if valued:
        parts.append(grid_us(samples, lo, end_us, step, cfg.lookback, valued).select("metric", "labels", "t_us", "value"))
    if present:
        reached = prepare_samples(samples, present, lo - cfg.lookback * MICROS, end_us).select(
            "metric", "labels", F.explode(reach_steps(F.col("ts_us"), step, cfg.lookback)).alias("t_us"), F.lit(None).cast("double").alias("value")
        )
        parts.append(reached.filter((F.col("t_us") > F.lit(lo)) & (F.col("t_us") <= F.lit(end_us))))
    return _with_bits(reduce(DataFrame.unionByName, parts), end_us, step)


def _with_bits(steps: DataFrame, end_us: int, step: int) -> DataFrame:
    back = F.lit(end_us) - F.col("t_us")
    place = idiv(F.pmod(back, F.lit(HOUR_US)), step * MICROS)
    part = idiv(place, BITS).cast("int") if step * BITS < 3600 else F.lit(0)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(BITS)).cast("int"))
    return with_label_columns(steps.withColumns({"q": idiv(back, HOUR_US).cast("int"), "part": part, "bit": bit}))


def _steps(condition: Column) -> Column:
    """Bitmap of the steps at which the condition holds for some row of the group."""
    return F.coalesce(F.bit_or(F.when(condition, F.col("bit"))), F.lit(0).cast("long"))


def _both(a: Column | str, b: Column | str) -> Column:
    return (F.col(a) if isinstance(a, str) else a).bitwiseAND(F.col(b) if isinstance(b, str) else b)


def _unless(a: str, b: str) -> Column:
    return F.col(a).bitwiseAND(F.bitwise_not(F.col(b)))


def to_instants(df: DataFrame, window_h: int, hours: int) -> DataFrame:
    """Replace q by every instant x whose trailing window holds the row's step."""
    q = F.col("q")
    lo = F.greatest(q - F.lit(window_h - 1), F.lit(0))
    hi = F.least(q, F.lit(hours - 1))
    if window_h == 1:
        return df.filter(q <= F.lit(hours - 1)).withColumnRenamed("q", "x")
    xs = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return df.select("*", F.explode(xs).alias("x")).drop("q")


def _count(rows: DataFrame, keys: Sequence[str], counted: str, out: str, window_h: int, hours: int) -> DataFrame:
    """Distinct values of ``counted``, null being one, per instant and keys."""
    seen = to_instants(rows.select("q", *keys, counted).distinct(), window_h, hours).select("x", *keys, counted).distinct()
    return seen.groupBy("x", *keys).agg(F.count("*").alias(out))


def _beside(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables by cluster and hour; an absent _id equals an absent one."""
    right = right.withColumnsRenamed({c: f"_r_{c}" for c in CLUSTER})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in CLUSTER])
    return left.join(right, same, how).drop(*(f"_r_{c}" for c in CLUSTER))


# ---------------------------------------------------------------- what clusters ran when


def component_steps(g: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per cluster, hour and component name: the steps at which it was present, healthy, retired, and healthy but not retired."""
    succeeded = F.col("metric") == C.CSV_SUCCEEDED
    names = g.filter(F.col("metric").isin(C.CSV_SUCCEEDED, C.CSV_ABNORMAL)).groupBy(*CLUSTER, "name").agg(
        _steps(succeeded).alias("present"),
        _steps(succeeded & healthy()).alias("well"),
        _steps(~succeeded & is_retired(cfg)).alias("retired"),
    )
    return names.withColumn("live", _unless("well", "retired"))


def cluster_steps(g: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per cluster and hour: the steps with a platform component, a healthy one, a healthy package; and its live packages."""
    none = F.lit(0).cast("long")
    return component_steps(g, cfg).groupBy(*CLUSTER).agg(
        F.coalesce(F.bit_or(F.when(is_platform(cfg), F.col("present"))), none).alias("platform_any"),
        F.coalesce(F.bit_or(F.when(is_platform(cfg), F.col("well"))), none).alias("platform_healthy"),
        F.coalesce(F.bit_or(F.when(is_package(cfg), F.col("well"))), none).alias("package_healthy"),
        F.collect_list(F.when(is_package(cfg) & (F.col("live") != 0), F.struct("name", "live"))).alias("packages"),
    )


def _external_subscriptions(g: DataFrame, cfg: ReportConfig) -> DataFrame:
    return g.filter((F.col("metric") == C.SUBSCRIPTION) & is_external(cfg))


def _packages(clusters: DataFrame, platform: str) -> DataFrame:
    """Live packages of each cluster and hour at steps with the platform: name and steps."""
    found = clusters.select("*", F.inline("packages")).withColumn("steps", _both("live", platform))
    return found.filter("steps != 0").drop("packages", "live")


# ---------------------------------------------------------------- the analyses, from a frame of steps


def _subscriptions(g: DataFrame, cfg: ReportConfig, window_h: int, hours: int) -> DataFrame:
    return _count(_external_subscriptions(g, cfg), ["email_domain"], "labels", "series", window_h, hours)


def _adopters(g: DataFrame, cfg: ReportConfig, window_h: int, hours: int, platform: str) -> DataFrame:
    series = _external_subscriptions(g, cfg).groupBy(*CLUSTER, "labels", "email_domain").agg(_steps(F.lit(True)).alias("steps"))
    clusters = cluster_steps(g, cfg).select(*CLUSTER, _both(platform, "package_healthy").alias("adopted"))
    rows = _beside(series, clusters.filter("adopted != 0")).filter(_both("steps", "adopted") != 0)
    return _count(rows, ["email_domain"], "labels", "series", window_h, hours)


def _installs(g: DataFrame, cfg: ReportConfig, window_h: int, hours: int, platform: str) -> DataFrame:
    # A cluster's customer at a step is that of its highest-valued series; NaN lowest, ties to the smallest label text.
    order = F.struct(F.isnan("value").alias("nan"), (-F.col("value")).alias("neg"), labels_text("labels").alias("txt"))
    customer = _external_subscriptions(g, cfg).groupBy(*CLUSTER, "bit").agg(F.min_by("email_domain", order).alias("email_domain"))
    customers = customer.groupBy(*CLUSTER, "email_domain").agg(_steps(F.lit(True)).alias("theirs"))
    rows = _packages(_beside(cluster_steps(g, cfg), customers), platform).filter(_both("steps", "theirs") != 0)
    return _count(rows.filter("_id IS NOT NULL"), ["email_domain", "name"], "_id", "clusters", window_h, hours)


def _platform_components(g: DataFrame, cfg: ReportConfig, window_h: int, hours: int) -> DataFrame:
    rows = component_steps(g, cfg).filter(is_platform(cfg) & (F.col("live") != 0))
    return _count(rows, ["_id"], "name", "components", window_h, hours)


def _cluster_packages(g: DataFrame, cfg: ReportConfig, window_h: int, hours: int) -> DataFrame:
    return _count(_packages(cluster_steps(g, cfg), "platform_any"), ["_id"], "name", "packages", window_h, hours)


def _platform_version_clusters(g: DataFrame, cfg: ReportConfig, window_h: int, hours: int) -> DataFrame:
    succeeded = F.col("metric") == C.CSV_SUCCEEDED
    components = g.filter(F.col("metric").isin(C.CSV_SUCCEEDED, C.CSV_ABNORMAL) & is_platform(cfg))
    versions = components.groupBy(*CLUSTER, "version").agg(
        _steps(succeeded & healthy()).alias("well"), _steps(~succeeded & is_retired(cfg)).alias("retired")
    )
    rows = versions.filter(_unless("well", "retired") != 0)
    seen = to_instants(rows.select("q", "version", "_id").distinct(), window_h, hours)
    return seen.groupBy("x", "version").agg(F.count_distinct("_id").alias("clusters"))


def subscriptions_by_domain(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, window_h: int = 3) -> DataFrame:
    """External subscription series seen in the window before each instant, per domain."""
    g = step_frame(samples, end_us, cfg.hours, window_h, [], [C.SUBSCRIPTION], cfg)
    return _subscriptions(g, cfg, window_h, cfg.hours)


def adopters_by_domain(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, window_h: int = 3) -> DataFrame:
    """External subscription series whose cluster has a healthy platform and package at the same step."""
    g = step_frame(samples, end_us, cfg.hours, window_h, [C.CSV_SUCCEEDED], [C.SUBSCRIPTION], cfg)
    return _adopters(g, cfg, window_h, cfg.hours, "platform_healthy")


def installs_by_domain(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, window_h: int = 3) -> DataFrame:
    """Clusters per (domain, package name) with the package healthy, unretired, on a platform cluster."""
    g = step_frame(samples, end_us, cfg.hours, window_h, [C.SUBSCRIPTION, C.CSV_SUCCEEDED], [C.CSV_ABNORMAL], cfg)
    return _installs(g, cfg, window_h, cfg.hours, "platform_healthy")


def platform_components_by_cluster(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, window_h: int = 1) -> DataFrame:
    """Healthy, unretired platform component names per cluster in the window before each instant."""
    g = step_frame(samples, end_us, cfg.hours, window_h, [C.CSV_SUCCEEDED], [C.CSV_ABNORMAL], cfg)
    return _platform_components(g, cfg, window_h, cfg.hours)


def packages_by_cluster(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, window_h: int = 1) -> DataFrame:
    """Healthy, unretired package names per cluster with the platform present, per instant."""
    g = step_frame(samples, end_us, cfg.hours, window_h, [C.CSV_SUCCEEDED], [C.CSV_ABNORMAL], cfg)
    return _cluster_packages(g, cfg, window_h, cfg.hours)


def clusters_by_platform_version(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, window_h: int = 1) -> DataFrame:
    """Clusters per healthy, unretired platform version (null included), per instant."""
    g = step_frame(samples, end_us, cfg.hours, window_h, [C.CSV_SUCCEEDED], [C.CSV_ABNORMAL], cfg)
    return _platform_version_clusters(g, cfg, window_h, cfg.hours)


# ---------------------------------------------------------------- fleet means

MEAN_METRICS = {
    "cpu_capacity": (C.CLUSTER_CAPACITY_CPU, 1.0),
    "nodes": (C.CLUSTER_NODES, 1.0),
    "ram": (C.CLUSTER_MEMORY, GIB),
}


def fleet_means(samples: DataFrame, end_us: int, gauges: Sequence[str], cfg: ReportConfig = DEFAULT, step: int | None = None) -> DataFrame:
    """Hourly means of gauges over series on clusters with, and on those without, the platform: gauge, platform, x, value.

    Eligibility is decided per step: the series' cluster has, or has no,
    platform csv_succeeded series of any value at that step. The result per
    instant is the mean of the step means in its hour; NaN propagates.
    """
    names = {MEAN_METRICS[g][0]: g for g in gauges}
    g = step_frame(samples, end_us, cfg.hours, 1, list(names), [C.CSV_SUCCEEDED], cfg, step)
    platform = g.filter((F.col("metric") == C.CSV_SUCCEEDED) & is_platform(cfg)).groupBy(*CLUSTER).agg(_steps(F.lit(True)).alias("on"))
    series = _beside(g.filter(F.col("metric").isin(list(names))), platform, "left")
    gauge = reduce(lambda c, m: c.when(F.col("metric") == m, names[m]), names, F)
    divisor = reduce(lambda c, m: c.when(F.col("metric") == m, MEAN_METRICS[names[m]][1]), names, F)
    per_step = series.groupBy(
        gauge.alias("gauge"), F.coalesce(_both("bit", "on") != 0, F.lit(False)).alias("platform"), "q", "t_us"
    ).agg(F.avg(F.col("value") / divisor).alias("v"))
    return per_step.groupBy("gauge", "platform", F.col("q").alias("x")).agg(F.avg("v").alias("value"))


def fleet_mean(samples: DataFrame, end_us: int, gauge: str, with_platform: bool, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One gauge of fleet_means, on clusters with or without the platform: x, value."""
    return fleet_means(samples, end_us, [gauge], cfg).filter(F.col("platform") == with_platform).select("x", "value")


# ---------------------------------------------------------------- variants


def _stacked(parts: dict[str, DataFrame], label: str, keys: Sequence[str]) -> DataFrame:
    """Results under each other, each with its name; keys that a result lacks are null, and its last column is the value."""
    rows = [
        df.select(
            F.lit(name).alias(label), "x", *(F.col(k) if k in df.columns[:-1] else F.lit(None).cast("string").alias(k) for k in keys),
            F.col(df.columns[-1]).alias("value"),
        )
        for name, df in parts.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def instant_variants(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Domain, adoption, install, component and capacity analyses read at single instants.

    Each instant e_x = T - x h reads every series' latest sample in
    (e_x - lookback, e_x]. The adoption and install forms accept a platform
    series of any value. Long output: analysis, x, email_domain, _id, name,
    version, value. The readings are written once for all analyses.
    """
    hours, look_us = cfg.hours, cfg.lookback * MICROS
    metrics = [C.SUBSCRIPTION, C.CSV_SUCCEEDED, C.CSV_ABNORMAL, C.CLUSTER_CAPACITY_CPU]
    df = prepare_samples(samples, metrics, end_us - (hours - 1) * HOUR_US - look_us, end_us)
    instants = reach_steps(F.col("ts_us"), 3600, cfg.lookback)
    read = latest_by_ts(df.withColumn("t_us", F.explode(instants)), ["metric", "labels", "t_us"])
    read = read.filter((F.col("t_us") > F.lit(end_us - hours * HOUR_US)) & (F.col("t_us") <= F.lit(end_us)))
    g = materialize(_with_bits(read.drop("ts_us"), end_us, 3600), "instant-readings")
    capacity = g.filter(F.col("metric") == C.CLUSTER_CAPACITY_CPU)
    on = cluster_steps(g, cfg).filter("platform_any != 0").select(*CLUSTER)
    parts = {
        "subscriptions_by_domain": _subscriptions(g, cfg, 1, hours),
        "adopters_by_domain": _adopters(g, cfg, 1, hours, "platform_any"),
        "installs_by_domain": _installs(g, cfg, 1, hours, "platform_any"),
        "platform_components_by_cluster": _platform_components(g, cfg, 1, hours),
        "packages_by_cluster": _cluster_packages(g, cfg, 1, hours),
        "clusters_by_platform_version": _platform_version_clusters(g, cfg, 1, hours),
        "platform_mean_cpu_capacity": _beside(capacity, on, "left_semi").groupBy(F.col("q").alias("x")).agg(F.avg("value").alias("value")),
    }
    parts = {name: df.withColumn(df.columns[-1], F.col(df.columns[-1]).cast("double")) for name, df in parts.items()}
    return _stacked(parts, "analysis", ["email_domain", "_id", "name", "version"])


def coarse_step_variants(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT, step: int = 1800) -> DataFrame:
    """The six platform / no-platform fleet means on a coarser step grid (default 30 min).

    Long output: analysis, x, value.
    """
    name = F.concat(F.when(F.col("platform"), "platform_mean_").otherwise("no_platform_mean_"), F.col("gauge"))
    return fleet_means(samples, end_us, list(MEAN_METRICS), cfg, step).select(name.alias("analysis"), "x", "value")


def presence_variants(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One-hour presence counts per instant, in one long table.

    external_domains: external subscription series per domain;
    platform_series: healthy platform series per cluster;
    package_series: healthy package series per cluster;
    version_steps: steps at which a cluster reports a healthy platform version.
    Columns: variant, x, email_domain, _id, version, value. Healthy series are written once for the last three.
    """
    g = step_frame(samples, end_us, cfg.hours, 1, [C.CSV_SUCCEEDED], [], cfg).filter(healthy())
    series = g.groupBy(*CLUSTER, "name", "version", "labels").agg(_steps(F.lit(True)).alias("steps"))
    series = materialize(series.withColumns({"platform": is_platform(cfg), "package": is_package(cfg)}), "healthy-series")
    versions = series.filter("platform").groupBy(*CLUSTER, "version").agg(F.bit_count(F.bit_or("steps")).cast("long").alias("steps"))
    parts = {
        "external_domains": subscriptions_by_domain(samples, end_us, cfg, 1),
        "platform_series": _count(series.filter("platform"), ["_id"], "labels", "series", 1, cfg.hours),
        "package_series": _count(series.filter("package"), ["_id"], "labels", "series", 1, cfg.hours),
        "version_steps": versions.groupBy(F.col("q").alias("x"), "_id", "version").agg(F.sum("steps").alias("steps")),
    }
    return _stacked(parts, "variant", ["email_domain", "_id", "version"])
