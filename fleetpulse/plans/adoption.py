"""Adoption over time: customers' first steps, version rollouts and failed installs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config as C
from fleetpulse.config import DEFAULT, ReportConfig
from fleetpulse.functions.names import package_name, split_version
from fleetpulse.functions.timefmt import DAY_US, HOUR_US, utc_day
from fleetpulse.plans.measures import healthy, is_retired, report_grid, steps_seen
from fleetpulse.plans.report import GAUGE_PREFIX, HK, NONNEGATIVE, E, ReportSets


def adoption_journey(long: DataFrame) -> DataFrame:
    """Per external domain: its clusters, and the first hours it was seen, ran the platform and ran a package beside it.

    Takes the long measures. An hour is named by its end. Reduced per domain and
    cluster first, so a domain with very many clusters spreads over all tasks.
    """
    meas = F.col("measure")
    runs = (
        long.filter(meas.isin("olm_operators", "csv_operators"))
        .groupBy(*HK)
        .agg(F.bool_or(meas == "olm_operators").alias("platform"), F.bool_or(meas == "csv_operators").alias("package"))
    )
    seen = long.filter(meas == "email_clusters").select(*HK, "email_domain").join(runs, HK, "left")
    at = F.col(E) - F.col("hour") * F.lit(HOUR_US)
    per_cluster = seen.groupBy("email_domain", "_id").agg(
        F.min(at).alias("first_seen"),
        F.min(F.when(F.col("platform"), at)).alias("first_platform"),
        F.min(F.when(F.col("platform") & F.col("package"), at)).alias("first_adopted"),
        F.max(at).alias("last_seen"),
    )
    firsts = [F.timestamp_micros(F.min(c)).alias(c) for c in ("first_seen", "first_platform", "first_adopted")]
    return per_cluster.groupBy("email_domain").agg(
        F.count("_id").alias("clusters"), *firsts, F.timestamp_micros(F.max("last_seen")).alias("last_seen")
    )


def version_rollout(rs: ReportSets) -> DataFrame:
    """Per package version and day: clusters active with it, those new to it, and its share of the package's clusters.

    An hour belongs to the UTC day on which it starts. Names without a version
    count only among the package's clusters.
    """
    active = rs.active("has_m1")
    starts = F.timestamp_micros(F.col(E) - (F.col("hour") + F.lit(1)) * F.lit(HOUR_US))
    daily = active.select(
        package_name("name").alias("package"), split_version("name").alias("version"), utc_day(starts).alias("day"), "_id"
    ).distinct()
    totals = daily.groupBy("package", "day").agg(F.count_distinct("_id").alias("_all"))
    first = F.min("day").over(Window.partitionBy("package", "version", "_id"))
    per_day = (
        daily.filter(F.col("version").isNotNull())
        .withColumn("_new", F.col("day") == first)
        .groupBy("package", "version", "day")
        .agg(F.count("*").alias("clusters"), F.count_if("_new").alias("new_clusters"))
    )
    out = F.datediff("day", F.min("day").over(Window.partitionBy("package", "version")))
    return per_day.withColumn("days_out", out).join(totals, ["package", "day"]).select(
        "package", "version", "day", "clusters", "new_clusters", "days_out", (F.col("clusters") / F.col("_all")).alias("share")
    )


def install_failures(samples: DataFrame, end_us: int, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per component and reason: clusters that failed to install it, for how many hours, and how many recovered.

    A replaced component hasn't failed. A cluster has recovered if the component
    is healthy on it in an hour after its last failing one.
    """
    named = lambda steps: steps.filter("_id IS NOT NULL AND name IS NOT NULL").withColumn("component", package_name("name"))
    abnormal = named(steps_seen(samples, [end_us], cfg, [C.CSV_ABNORMAL]))
    failing = abnormal.filter(~is_retired(cfg)).select("component", "reason", "_id", "hour").distinct()
    # Hours count back from the report end, so the latest one is the smallest.
    failed = failing.groupBy("component", "reason", "_id").agg(F.count("*").alias("hours"), F.min("hour").alias("last_failed"))
    succeeded = named(report_grid(samples, [end_us], cfg, [C.CSV_SUCCEEDED]))
    well = succeeded.filter(healthy()).groupBy("component", "_id").agg(F.min("hour").alias("last_well"))
    return failed.join(well, ["component", "_id"], "left").groupBy("component", "reason").agg(
        F.count("*").alias("clusters"),
        F.sum("hours").alias("cluster_hours"),
        F.count_if(F.col("last_well") < F.col("last_failed")).alias("recovered_clusters"),
    )


def _usable(gauge: str) -> Column:
    """An hourly reading, or null if it is missing, infinite or CPU use below 0."""
    finite = F.abs(gauge) < float("inf")
    return F.when(finite & (F.col(gauge) >= 0) if gauge in NONNEGATIVE else finite, F.col(gauge))


def customer_usage(rs: ReportSets) -> DataFrame:
    """Per report end and external customer: its clusters, and what they used in core-hours, GiB-hours and node-hours.

    An hourly reading stands for its whole hour. Missing and infinite readings are
    left out, as is CPU use below 0. Summed per cluster first, so that a customer
    with very many clusters spreads over all tasks.
    """
    gauges = {
        "core_hours": "clusters_cpu", "workload_core_hours": "workload_cpu", "gib_hours": "clusters_ram",
        "workload_gib_hours": "workload_ram", "node_hours": "clusters_nodes",
    }

    hours = rs.clusters.filter("_id IS NOT NULL").select("*", F.explode("domains").alias("email_domain"))
    per_cluster = hours.groupBy(E, "email_domain", "_id").agg(
        F.count("*").alias("cluster_hours"), *[F.sum(_usable(g)).alias(name) for name, g in gauges.items()]
    )
    return per_cluster.groupBy(E, "email_domain").agg(
        F.count("*").alias("clusters"), *[F.sum(c).alias(c) for c in ("cluster_hours", *gauges)]
    )


def adopter_retention(rs: ReportSets, last_us: int) -> DataFrame:
    """Of the customers that started using packages in a week, how many still do in each later week up to last_us.

    A customer is active in a week if one of its clusters had a healthy platform and
    a healthy package in the same hour; its start is the first such week.
    """
    week, start = F.lit(7 * DAY_US), F.col("start")
    both = rs.clusters.filter("_id IS NOT NULL AND has_m2 AND has_m4")
    active = both.select(E, F.explode("domains").alias("email_domain")).filter("email_domain IS NOT NULL").distinct()
    weeks = active.groupBy("email_domain").agg(F.min(E).alias("start"), F.collect_set(E).alias("weeks"))
    on = F.array_contains("weeks", F.col(E))
    later = weeks.withColumn(E, F.explode(F.sequence(start, F.lit(last_us), week)))
    return later.groupBy("start", E).agg(
        F.count("*").alias("started"),
        F.count_if(on).alias("active"),
        F.count_if(on & (F.col(E) > start) & ~F.array_contains("weeks", F.col(E) - week)).alias("returned"),
    ).withColumn("share", F.col("active") / F.col("started"))


def package_footprint(rs: ReportSets) -> DataFrame:
    """Per package and gauge: the mean over clusters in hours they run the package, and in hours they don't.

    Takes platform clusters of external customers. A cluster that never runs a
    package is not paired with it: such clusters are all clusters but those that
    run it at some hour, so their sums are taken as a difference.
    """
    known = rs.clusters.filter("_id IS NOT NULL AND has_m1 AND has_m2").select(
        E, "_id", F.array_distinct(F.transform("active", package_name)).alias("running"), *[_usable(g).alias(g) for g in GAUGE_PREFIX]
    )
    own = known.groupBy(E, "_id").agg(*[F.avg(g).alias(f"own_{g}") for g in GAUGE_PREFIX])
    ever = known.select(E, "_id", F.explode("running").alias("package")).groupBy(E, "_id").agg(F.collect_set("package").alias("packages"))
    runs = F.array_contains("running", F.col("package"))
    per_cluster = (
        known.join(ever, [E, "_id"])
        .withColumn("package", F.explode("packages"))
        .groupBy(E, "_id", "package")
        .agg(*[F.avg(F.when(on, F.col(g))).alias(f"{side}_{g}") for side, on in (("with", runs), ("without", ~runs)) for g in GAUGE_PREFIX])
        .join(own, [E, "_id"])
    )

    def sums(side: str, out: str) -> list[Column]:
        return [f(f"{side}_{g}").alias(f"{out}_{n}_{g}") for g in GAUGE_PREFIX for f, n in ((F.sum, "sum"), (F.count, "n"))]

    per_package = per_cluster.groupBy(E, "package").agg(*sums("with", "with"), *sums("without", "without"), *sums("own", "runner"))
    joined = per_package.join(own.groupBy(E).agg(*sums("own", "all")), E)

    def figures(g: str) -> Column:
        never = F.col(f"all_n_{g}") - F.col(f"runner_n_{g}")
        never_sum = F.when(never > 0, F.col(f"all_sum_{g}") - F.coalesce(f"runner_sum_{g}", F.lit(0.0))).otherwise(0.0)
        without = never + F.col(f"without_n_{g}")
        return F.struct(
            F.lit(g).alias("measure"),
            F.col(f"with_n_{g}").alias("clusters_with"),
            (F.col(f"with_sum_{g}") / F.nullif(f"with_n_{g}", F.lit(0))).alias("mean_with"),
            without.alias("clusters_without"),
            ((never_sum + F.coalesce(f"without_sum_{g}", F.lit(0.0))) / F.nullif(without, F.lit(0))).alias("mean_without"),
        )

    return joined.select(E, "package", F.inline(F.array(*map(figures, GAUGE_PREFIX))))


def package_pairs(versions: DataFrame) -> DataFrame:
    """Packages that share clusters, and how much more often than chance (lift).

    Takes the highest version of each package by cluster. Clusters with the same
    packages are counted together before their pairs are listed.
    """
    per_cluster = versions.filter("_id IS NOT NULL").groupBy(E, "_id").agg(F.sort_array(F.collect_set("package")).alias("packages"))
    sets = per_cluster.groupBy(E, "packages").agg(F.count("*").alias("n"))
    single = sets.select(E, F.explode("packages").alias("package"), "n").groupBy(E, "package").agg(F.sum("n").alias("clusters"))
    first = sets.select(E, "packages", "n", F.posexplode("packages").alias("at", "package_a"))
    pairs = first.select(E, "package_a", F.explode(F.slice("packages", F.col("at") + 2, F.size("packages"))).alias("package_b"), "n")
    side = lambda s: single.select(E, F.col("package").alias(f"package_{s}"), F.col("clusters").alias(f"clusters_{s}"))
    counted = pairs.groupBy(E, "package_a", "package_b").agg(F.sum("n").alias("clusters"))
    joined = counted.join(side("a"), [E, "package_a"]).join(side("b"), [E, "package_b"]).join(sets.groupBy(E).agg(F.sum("n").alias("n")), E)
    chance = F.col("clusters_a").cast("double") * F.col("clusters_b")
    return joined.select(E, "package_a", "package_b", "clusters", "clusters_a", "clusters_b", (F.col("clusters") * F.col("n") / chance).alias("lift"))
