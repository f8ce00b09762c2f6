"""Cohorts, report metrics and the weekly 26-column report.

Everything is keyed by report_end_us, so one plan serves one week or a whole
range of weeks. Within an hour:

  active            = healthy packages (M4) without a retired row (M5) of
                      the same (_id, name)
  platform cohort   = clusters with a platform row (M2) whose (_id, name) is
                      not retired (M5), and an external customer row (M1)
  optional cohort   = clusters with an active package, a platform row and
                      an external customer row

Memberships are computed as aggregations of flags per (_id, name) and per
(report_end_us, hour, _id) rather than as joins, so a cluster counts once per
cohort and hour however many rows qualify it. Gauges, customers and active
packages ride along in the same cluster-hour row. All final aggregates are two-level (per
cluster, then per report end) and run with partial aggregation, so a cluster
or package holding a large share of rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import DEFAULT, REPORT_COLUMNS, ReportConfig
from fleetpulse.functions.names import numeric_version_key, package_name, split_version
from fleetpulse.functions.timefmt import format_report_date
from fleetpulse.operators.fold import reaveraging_fold
from fleetpulse.operators.grid import Ends, ends_table
from fleetpulse.plans.measures import hourly_measures_long
from fleetpulse.session import materialize

E = "report_end_us"
HK = [E, "hour", "_id"]

GAUGE_PREFIX = {
    "clusters_cpu": "avg_cpu_",
    "clusters_nodes": "avg_node_",
    "clusters_ram": "avg_ram_",
    "workload_cpu": "workload_cpu_",
    "workload_ram": "workload_ram_",
}
COHORT_SUFFIX = {"platform": "olm_clusters", "optional": "optional_clusters"}
NONNEGATIVE = {"clusters_cpu", "workload_cpu"}

MEAN_COLUMNS = [
    "avg_cpu_olm_clusters",
    "avg_node_olm_clusters",
    "avg_ram_olm_clusters",
    "avg_cpu_optional_clusters",
    "avg_node_optional_clusters",
    "avg_ram_optional_clusters",
    "workload_cpu_olm_clusters",
    "workload_ram_olm_clusters",
    "workload_cpu_optional_clusters",
    "workload_ram_optional_clusters",
]
UTILIZATION_COLUMNS = ["olm_utilization_cpu", "optional_utilization_cpu", "olm_utilization_ram", "optional_utilization_ram"]
BUCKET_COLUMNS = ["avg_cluster", "clusters_one", "clusters_twoToFour", "clusters_fiveToNine", "cluster_MoreTen"]


PACKAGE_MEASURES = ["olm_operators", "csv_operators", "retired_operators"]


def component_flags(long: DataFrame) -> DataFrame:
    """report_end_us, hour, _id, name, and whether that component is in M2, M4 and M5 there."""
    meas = F.col("measure")
    return (
        long.filter(meas.isin(PACKAGE_MEASURES))
        .groupBy(*HK, "name")
        .agg(*[F.bool_or(meas == m).alias(flag) for m, flag in zip(PACKAGE_MEASURES, ("in_m2", "in_m4", "in_m5"))])
    )


def cluster_hours(long: DataFrame) -> DataFrame:
    """One row per cluster and hour with all that a report needs of it.

    Columns: report_end_us, hour, _id; has_m1, has_m2, has_m4; platform and
    optional, the cohorts; the hourly gauges; domains, the customers of its M1
    rows; active, the names of its active packages.

    Rows are grouped by component first and by cluster then, so that membership
    tests are aggregations and later figures need no joins. A name is retired in an hour if
    any retired row shares its (_id, name). A row lists one cluster's components in one hour.
    """
    meas = F.col("measure")
    is_m1 = meas == "email_clusters"
    per_name = long.withColumn("domain", F.when(is_m1, F.col("email_domain"))).groupBy(*HK, "name", "domain").agg(
        F.bool_or(is_m1).alias("in_m1"),
        *[F.bool_or(meas == m).alias(flag) for m, flag in zip(PACKAGE_MEASURES, ("in_m2", "in_m4", "in_m5"))],
        *[F.max(F.when(meas == g, F.col("value"))).alias(g) for g in GAUGE_PREFIX],
    )
    live = ~F.col("in_m5")
    hours = per_name.groupBy(*HK).agg(
        *[F.bool_or(f"in_{m}").alias(f"has_{m}") for m in ("m1", "m2", "m4")],
        F.bool_or(F.col("in_m2") & live).alias("live_platform"),
        F.collect_list(F.when(F.col("in_m4") & live, F.struct("name"))).alias("active"),
        F.collect_list(F.when(F.col("in_m1"), F.struct("domain"))).alias("domains"),
        *[F.max(g).alias(g) for g in GAUGE_PREFIX],
    )
    member = F.col("_id").isNotNull() & F.col("has_m1")
    return hours.select(
        *HK, "has_m1", "has_m2", "has_m4",
        (member & F.col("live_platform")).alias("platform"),
        (member & F.col("has_m2") & (F.size("active") > 0)).alias("optional"),
        *GAUGE_PREFIX,
        F.col("domains.domain").alias("domains"),
        F.col("active.name").alias("active"),
    )


class ReportSets:
    """The hourly sets of a long measures table, shaped for the report metrics."""

    def __init__(self, long: DataFrame):
        self.long = long
        self.names, self.clusters = component_flags(long), cluster_hours(long)

    def written(self) -> ReportSets:
        """The same sets with the cluster-hours written once, for a report whose figures all read them."""
        self.clusters = materialize(self.clusters, "cluster-hours")
        return self

    def active(self, flag: str) -> DataFrame:
        """Active packages of known clusters with the flag: report_end_us, hour, _id, name, domains."""
        known = self.clusters.filter(F.col("_id").isNotNull() & F.col(flag))
        return known.select(*HK, F.explode("active").alias("name"), "domains")


def cohorts_from_sets(rs: ReportSets) -> DataFrame:
    """report_end_us, cohort ('platform' or 'optional'), hour, _id."""
    c = rs.clusters
    return c.filter("platform").select(E, F.lit("platform").alias("cohort"), "hour", "_id").unionByName(
        c.filter("optional").select(E, F.lit("optional").alias("cohort"), "hour", "_id")
    )


def customer_counts(rs: ReportSets) -> DataFrame:
    """total_customers and olm_customers per report end (ends without rows are absent)."""
    both = F.col("_id").isNotNull() & F.col("has_m2") & F.col("has_m4")
    rows = rs.clusters.select(E, both.alias("_both"), F.explode("domains").alias("domain"))
    per_domain = rows.groupBy(E, "domain").agg(F.bool_or("_both").alias("_both"))
    return per_domain.groupBy(E).agg(
        F.count("*").cast("long").alias("total_customers"),
        F.count_if(F.col("_both") & F.col("domain").isNotNull()).alias("olm_customers"),
    )


def unique_operators(rs: ReportSets) -> DataFrame:
    """Distinct (package, domain) pairs of active packages on platform clusters."""
    packages = rs.active("has_m2").select(E, package_name("name").alias("package"), "domains").distinct()
    pairs = packages.select(E, "package", F.explode("domains").alias("domain")).distinct()
    return pairs.groupBy(E).agg(F.count("*").alias("unique_operators"))


def cohort_cluster_counts(rs: ReportSets) -> DataFrame:
    """olm_clusters and optional_clusters: clusters ever in each cohort."""
    return cohort_means(rs).select(E, "olm_clusters", "optional_clusters")


def _member_value(cohort: str, gauge: str) -> Column:
    """A cohort member's hourly gauge: null outside the cohort; CPU below 0 dropped."""
    v = F.col(gauge)
    if gauge in NONNEGATIVE:
        v = F.when(v >= 0, v)
    return F.when(F.col(cohort), v)


def _ratio(cohort: str, num: str, den: str) -> Column:
    n, d = _member_value(cohort, num), _member_value(cohort, den)
    return F.when(d != 0, n / d)


def _fold(value: Column) -> Column:
    """Legacy re-averaging over a cluster's hours, newest (hour 0) first."""
    return reaveraging_fold(value, F.col("hour"))


def cohort_means(rs: ReportSets, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Resource means and utilization of both cohorts, in one two-level aggregate.

    Per cluster: the mean over its cohort hours of each gauge (or the legacy
    fold) and of the workload/cluster ratios; then the equal-weight mean of
    those cluster values per report end.
    """
    c = rs.clusters.filter(F.col("platform") | F.col("optional"))
    per_cols = []
    for g, prefix in GAUGE_PREFIX.items():
        for cohort, suffix in COHORT_SUFFIX.items():
            v = _member_value(cohort, g)
            agg = _fold(v) if cfg.time_agg == "fold" else F.avg(v)
            per_cols.append(agg.alias(prefix + suffix))
    ratios = {
        "olm_utilization_cpu": _ratio("platform", "workload_cpu", "clusters_cpu"),
        "optional_utilization_cpu": _ratio("optional", "workload_cpu", "clusters_cpu"),
        "olm_utilization_ram": _ratio("platform", "workload_ram", "clusters_ram"),
        "optional_utilization_ram": _ratio("optional", "workload_ram", "clusters_ram"),
    }
    per_cols += [F.avg(v).alias(k) for k, v in ratios.items()]
    per_cols += [F.bool_or("platform").alias("_in_platform"), F.bool_or("optional").alias("_in_optional")]
    per = c.groupBy(E, "_id").agg(*per_cols)
    out = MEAN_COLUMNS + UTILIZATION_COLUMNS
    # A cluster is ever in a cohort exactly when its per-cluster row says so;
    # _id is never null here, so these counts equal distinct _id counts.
    return per.groupBy(E).agg(
        *[F.avg(k).alias(k) for k in out],
        F.count_if("_in_platform").alias("olm_clusters"),
        F.count_if("_in_optional").alias("optional_clusters"),
    )


def _max_version(col: str, cfg: ReportConfig) -> Column:
    if cfg.version_order == "numeric":
        return F.max(numeric_version_key(col))["text"]
    return F.max(col)


def operator_versions(rs: ReportSets, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Highest version of each active package per external cluster over the span.

    Columns: report_end_us, _id, package, version (null when no version).
    """
    named = rs.active("has_m1").select(E, "_id", package_name("name").alias("package"), split_version("name").alias("version"))
    return named.groupBy(E, "_id", "package").agg(_max_version("version", cfg).alias("version"))


def latest_version_share(ov: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Percent of (cluster, package) rows at their package's fleet-wide highest version.

    Counted per (package, version) first, so a popular package is reduced by
    partial aggregation instead of being gathered into one window partition.
    """
    per_version = ov.groupBy(E, "package", "version").agg(F.count("*").alias("n"))
    if cfg.version_order == "numeric":
        top = F.max_by(F.col("n"), numeric_version_key("version"))
    else:
        top = F.max_by(F.col("n"), F.col("version"))
    per_package = per_version.groupBy(E, "package").agg(
        F.sum("n").alias("rows"),
        F.coalesce(top, F.lit(0)).alias("latest"),
    )
    return per_package.groupBy(E).agg(
        (F.lit(100.0) * F.sum("latest") / F.sum("rows")).alias("latest_version")
    )


def packages_per_cluster_buckets(ov: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean packages per cluster and cluster counts in the four size bands."""
    n = ov.groupBy(E, "_id").agg(F.count("*").alias("n"))
    bands = []
    for name, (lo, hi) in zip(BUCKET_COLUMNS[1:], cfg.bucket_edges):
        cond = F.col("n") >= lo if hi is None else F.col("n").between(lo, hi)
        bands.append(F.count_if(cond).alias(name))
    return n.groupBy(E).agg(F.avg("n").alias("avg_cluster"), *bands)


def platform_versions(long: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Highest healthy, unretired platform version per external cluster.

    Platform rows (M2) without a retired platform row (M3) of the same
    (_id, name, version), with a version, on clusters with an M1 row.
    """
    meas = F.col("measure")
    rows = (
        long.filter(meas.isin("olm_operators", "olm_retired", "email_clusters"))
        .groupBy(*HK, "name", "version")
        .agg(
            F.bool_or(meas == "olm_operators").alias("in_m2"),
            F.bool_or(meas == "olm_retired").alias("in_m3"),
            F.bool_or(meas == "email_clusters").alias("in_m1"),
        )
    )
    m1 = rows.filter("in_m1").select(*HK)
    live = rows.filter(F.col("in_m2") & ~F.col("in_m3") & F.col("version").isNotNull()).join(m1, HK, "left_semi")
    return live.groupBy(E, "_id").agg(_max_version("version", cfg).alias("version"))


def report_rows(ends: DataFrame, long: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One report row per row of ends (report_end_us), in the 26-column order.

    The per-end aggregates are left-joined onto the list of ends, so a week
    without data still gets its row: counts 0, means null.
    """
    rs = ReportSets(long).written()
    ov = operator_versions(rs, cfg)
    parts = [
        customer_counts(rs),
        unique_operators(rs),
        cohort_means(rs, cfg),
        packages_per_cluster_buckets(ov, cfg),
        latest_version_share(ov, cfg),
    ]
    out = ends
    for p in parts:
        out = out.join(p, E, "left")
    cols = []
    for name, typ in REPORT_COLUMNS:
        if name == "Date":
            cols.append(format_report_date(F.timestamp_micros(F.col(E))).alias("Date"))
        elif typ == "bigint":
            cols.append(F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long")).alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return out.select(E, *cols)


def weekly_reports(spark: SparkSession, samples: DataFrame, ends: Ends, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Report rows for every report end, from raw samples, in one job.

    Columns: report_end_us then the 26 report columns.
    """
    return report_rows(ends_table(spark, ends), hourly_measures_long(samples, ends, cfg), cfg)


def cohort_membership_changes(rs: ReportSets, week_us: int) -> DataFrame:
    """Per report end and cohort: clusters, and how many entered, left or stayed.

    A cluster is in a cohort for a week when it is in it in any hour of that
    week. Each week's member set is full-outer-joined with the previous
    week's (report_end_us shifted by one week) on (cohort, _id), so the
    comparison is a single keyed join rather than a per-week loop.
    """
    c = rs.clusters
    members = c.filter("platform").select(E, F.lit("platform").alias("cohort"), "_id").unionByName(
        c.filter("optional").select(E, F.lit("optional").alias("cohort"), "_id")
    ).distinct()
    cur = members.withColumn("cur", F.lit(True))
    prev = members.select((F.col(E) + F.lit(week_us)).alias(E), "cohort", "_id").withColumn("prev", F.lit(True))
    j = cur.join(prev, [E, "cohort", "_id"], "full")
    now, before = F.coalesce(F.col("cur"), F.lit(False)), F.coalesce(F.col("prev"), F.lit(False))
    return j.groupBy(E, "cohort").agg(
        F.count_if(now).alias("clusters"),
        F.count_if(now & ~before).alias("entered"),
        F.count_if(before & ~now).alias("left"),
        F.count_if(now & before).alias("stayed"),
    )


def package_upgrades(rs: ReportSets) -> DataFrame:
    """Upgrades seen as a retired version next to a newer active one on the same cluster.

    Per (report end, hour, cluster, package) the active side is reduced to its
    highest version first, so each retired row meets one row: a many-to-one
    join, never all pairs of a group. Versions compare by number, and only a
    lower retired version counts: a rollback is no upgrade. Output per (report_end_us, _id,
    package, old_version, new_version): the hours at which both were seen.
    """
    named = rs.names.select(*HK, package_name("name").alias("package"), split_version("name").alias("version"),
                            "in_m4", "in_m5")
    active = named.filter(F.col("in_m4") & ~F.col("in_m5")).groupBy(*HK, "package").agg(
        F.max(numeric_version_key("version")).alias("new_key")
    )
    retired = named.filter(F.col("in_m5") & F.col("version").isNotNull()).select(
        *HK, "package", F.col("version").alias("old_version")
    ).distinct()
    pairs = retired.join(active, HK + ["package"], "inner").filter(numeric_version_key("old_version") < F.col("new_key"))
    pairs = pairs.withColumn("new_version", F.col("new_key.text"))
    return pairs.groupBy(E, "_id", "package", "old_version", "new_version").agg(
        F.max("hour").alias("first_hour"), F.min("hour").alias("last_hour"), F.count("*").alias("hours")
    )
