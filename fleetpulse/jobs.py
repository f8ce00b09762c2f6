"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the Parquet tables it needs from `base` (samples.parquet,
responses.parquet, report_history.parquet, report_requests.parquet) and
returns a lazy DataFrame. Report ends are midnight UTC, passed as a date,
datetime or ISO text; they default to DEFAULT_END (and ranges to DEFAULT_END ..
DEFAULT_LAST_END), so each job also runs with no arguments beyond the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse import config as C
from fleetpulse.config import DEFAULT, ReportConfig
from fleetpulse.functions.timefmt import DAY_US, utc_micros
from fleetpulse.operators.grid import Ends, ends_table
from fleetpulse.plans import measures as MS
from fleetpulse.plans import report as R
from fleetpulse.plans.measures import PRESENCE_METRICS, REPORT_METRICS
from fleetpulse.session import add_missing, materialize, run_folder
from fleetpulse.sources.samples import read_samples

DEFAULT_END = "2024-01-08"
DEFAULT_LAST_END = "2024-01-29"


def weekly_ends(first, last) -> list[int]:
    """Report ends every 7 days from first up to last, as epoch micros."""
    a, b = utc_micros(first), utc_micros(last)
    if b < a:
        return []
    return list(range(a, b + 1, 7 * DAY_US))


def _one_end(report_end) -> list[int]:
    return [utc_micros(report_end)]


def _drop_end(df: DataFrame) -> DataFrame:
    return df.drop("report_end_us")


def _measures(spark, base, report_end, cfg):
    return MS.hourly_measures(read_samples(spark, base), _one_end(report_end), cfg)


# ---------------------------------------------------------------- hourly measures


def email_clusters(spark: SparkSession, base: str, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters of external customers seen in each hour of the week (hour, _id, email_domain)."""
    return _drop_end(_measures(spark, base, report_end, cfg).m1)


def platform_components(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Platform components healthy at some step of each hour (hour, _id, name, version)."""
    return _drop_end(_measures(spark, base, report_end, cfg).m2)


def platform_retired(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Retired platform components present in each hour (hour, _id, name, version)."""
    return _drop_end(_measures(spark, base, report_end, cfg).m3)


def healthy_packages(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Packages healthy at some step of each hour (hour, _id, name)."""
    return _drop_end(_measures(spark, base, report_end, cfg).m4)


def retired_components(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Retired components, platform included, present in each hour (hour, _id, name)."""
    return _drop_end(_measures(spark, base, report_end, cfg).m5)


def hourly_gauges(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly means of the five per-cluster resource gauges (measure, hour, _id, value)."""
    return _drop_end(_measures(spark, base, report_end, cfg).gauges)


def point_measures(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The ten measures read at one instant per hour, in the long layout."""
    return _drop_end(MS.point_measures_long(read_samples(spark, base), _one_end(report_end), cfg))


def measure_gap_fill(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Windowed measures, with point readings only for wholly empty (measure, hour) slices."""
    samples = read_samples(spark, base)
    ends = _one_end(report_end)
    window = _written_measures(spark, base, ends, cfg, REPORT_METRICS)
    point = MS.point_measures_long(samples, ends, cfg)
    return _drop_end(MS.gap_fill(window, point))


def series_presence(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Steps with a value per series and hour of the week."""
    return MS.series_presence(read_samples(spark, base), utc_micros(report_end), cfg)


def _written_measures(spark, base, ends: Ends, cfg, metrics=PRESENCE_METRICS) -> DataFrame:
    """Hourly measures written once for the many branches that read them; without the gauges unless asked for."""
    return materialize(MS.hourly_measures_long(read_samples(spark, base), ends, cfg, metrics), "hourly-measures")


def _long(spark, base, report_end, cfg, metrics=PRESENCE_METRICS) -> DataFrame:
    return _written_measures(spark, base, _one_end(report_end), cfg, metrics)


def _sets(spark, base, report_end, cfg, metrics=PRESENCE_METRICS) -> R.ReportSets:
    return R.ReportSets(_long(spark, base, report_end, cfg, metrics))


def hourly_cohorts(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Platform and optional cohort members, hour by hour (cohort, hour, _id)."""
    return _drop_end(R.cohorts_from_sets(_sets(spark, base, report_end, cfg)))


# ---------------------------------------------------------------- report metrics


def _single_row(spark, df: DataFrame, report_end, cols, counts=()) -> DataFrame:
    """Left-join a per-end aggregate onto its one report end, zero-filling counts."""
    ends = ends_table(spark, _one_end(report_end))
    out = ends.join(df, R.E, "left")
    sel = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in counts else F.col(c) for c in cols]
    return out.select(*sel)


def customer_counts(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """External customers, and customers running both the platform and a package."""
    cols = ["total_customers", "olm_customers"]
    return _single_row(spark, R.customer_counts(_sets(spark, base, report_end, cfg)), report_end, cols, cols)


def unique_operators(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct (package, customer domain) pairs of active packages on platform clusters."""
    cols = ["unique_operators"]
    return _single_row(spark, R.unique_operators(_sets(spark, base, report_end, cfg)), report_end, cols, cols)


def cohort_cluster_counts(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters ever in the platform cohort and ever in the optional cohort."""
    cols = ["olm_clusters", "optional_clusters"]
    return _single_row(spark, R.cohort_cluster_counts(_sets(spark, base, report_end, cfg)), report_end, cols, cols)


def cohort_resource_means(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort means of CPU, nodes, memory, workload CPU and workload memory."""
    means = R.cohort_means(_sets(spark, base, report_end, cfg, REPORT_METRICS), cfg)
    return _single_row(spark, means, report_end, R.MEAN_COLUMNS)


def resource_means_fold(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cohort resource means with the legacy hour-by-hour re-averaging."""
    return cohort_resource_means(spark, base, report_end, cfg.with_(time_agg="fold"))


def cohort_utilization(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean share of cluster CPU and memory used by workloads, per cohort."""
    means = R.cohort_means(_sets(spark, base, report_end, cfg, REPORT_METRICS), cfg)
    return _single_row(spark, means, report_end, R.UTILIZATION_COLUMNS)


def _versions(spark, base, report_end, cfg):
    return R.operator_versions(_sets(spark, base, report_end, cfg), cfg)


def operator_versions(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Highest version of each active package per external cluster (_id, package, version)."""
    return _drop_end(_versions(spark, base, report_end, cfg))


def latest_version_share(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Percent of (cluster, package) pairs on their package's highest version."""
    ov = _versions(spark, base, report_end, cfg)
    return _single_row(spark, R.latest_version_share(ov, cfg), report_end, ["latest_version"])


def latest_version_numeric(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """As latest_version_share, with versions ordered by their numbers."""
    return latest_version_share(spark, base, report_end, cfg.with_(version_order="numeric"))


def packages_per_cluster_buckets(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean packages per external cluster and clusters in four size bands."""
    ov = _versions(spark, base, report_end, cfg)
    return _single_row(spark, R.packages_per_cluster_buckets(ov, cfg), report_end, R.BUCKET_COLUMNS,
                       R.BUCKET_COLUMNS[1:])


def platform_versions(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Highest healthy, unretired platform version per external cluster (_id, version)."""
    return _drop_end(R.platform_versions(_long(spark, base, report_end, cfg), cfg))


def package_version_counts(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters per (package, version), with the number of distinct packages."""
    ov = _versions(spark, base, report_end, cfg)
    n_packages = ov.groupBy(R.E).agg(F.count_distinct("package").alias("distinct_packages"))
    counts = ov.filter(F.col("version").isNotNull()).groupBy(R.E, "package", "version").agg(
        F.count("*").alias("clusters")
    )
    return counts.join(n_packages, R.E, "inner").select("package", "version", "clusters", "distinct_packages")


def platform_version_counts(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters per highest healthy, unretired platform version."""
    pv = R.platform_versions(_long(spark, base, report_end, cfg), cfg)
    return pv.groupBy("version").agg(F.count("*").alias("clusters"))


# ---------------------------------------------------------------- weekly report


def weekly_report_rows(spark, base, ends: Ends, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return R.weekly_reports(spark, read_samples(spark, base), ends, cfg)


def weekly_report(spark, base, report_end=DEFAULT_END, save: bool = False, history_path=None,
                  extract_path=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The 26-column weekly report for one report end.

    With save=True the row is upserted by Date into the history table at
    history_path (which the kept history seeds at first) and the dashboard
    extract at extract_path is rewritten;
    otherwise nothing is written.
    """
    row = _drop_end(weekly_report_rows(spark, base, _one_end(report_end), cfg))
    if save:
        from fleetpulse.config import REPORT_COLUMNS
        from fleetpulse.sources.history import save_report

        saved = save_report(spark, row, history_path, extract_path, seed_history=_clean_history(spark, base))
        day = F.date_from_unix_date(F.lit(utc_micros(report_end) // DAY_US))
        cols = [F.date_format("Date", "M/d/yyyy").alias("Date")] + [
            F.col(c).cast(t).alias(c) for c, t in REPORT_COLUMNS[1:]
        ]
        return saved.filter(F.col("Date") == day).select(*cols)
    return row


def weekly_report_from_landed(spark, landed_path, first_end=DEFAULT_END, last_end=None,
                              cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly reports read from a landed sample table (see sample_landing).

    The landed table is partitioned by metric and day, so the scan reads only
    the partitions of the report metrics and the weeks asked for.
    """
    from fleetpulse.streaming.landing import read_landed

    ends = weekly_ends(first_end, last_end or first_end)
    return _drop_end(R.weekly_reports(spark, read_landed(spark, landed_path), ends, cfg))


def weekly_report_range(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                        cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The weekly report for every report end from first_end to last_end, in one job."""
    return _drop_end(weekly_report_rows(spark, base, weekly_ends(first_end, last_end), cfg))


def literal_span_report(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report over only the 4 hours before the report end."""
    return weekly_report(spark, base, report_end, cfg=cfg.with_(hours=4))


# ---------------------------------------------------------------- history and requests


def _history_text(spark, base):
    from fleetpulse.sources.history import with_storage_order
    from fleetpulse.sources.samples import read_history_text

    return with_storage_order(read_history_text(spark, base))


def _clean_history(spark, base) -> DataFrame:
    from fleetpulse.sources.history import latest_per_date, typed_history

    return latest_per_date(typed_history(_history_text(spark, base)))


def history_clean(spark, base) -> DataFrame:
    """The kept history text as typed report rows, every stored row kept."""
    from fleetpulse.sources.history import typed_history

    return typed_history(_history_text(spark, base)).drop("_stored")


def history_preview(spark, base, n: int = 5) -> DataFrame:
    """The n most recent reports in history (one row per date, the later copy winning)."""
    return _clean_history(spark, base).orderBy(F.col("Date").desc()).limit(n)


def history_export(spark, base, extract_path=None) -> DataFrame:
    """The dashboard CSV extract of the history as numbered lines, header first; written to extract_path if given."""
    from fleetpulse.sources.history import export_lines, publish_extract

    if extract_path:
        publish_extract(_clean_history(spark, base), extract_path)

    return export_lines(_clean_history(spark, base))


def history_merge(spark, base, report_end=DEFAULT_END, history_path=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """History with the weekly report for report_end upserted by Date.

    With history_path the merged history is written there as a new snapshot
    (the kept history seeds a table that does not exist yet) and returned
    from the written files.
    """
    from fleetpulse.sources.history import report_rows_as_history, save_report, upsert

    row = _drop_end(weekly_report_rows(spark, base, _one_end(report_end), cfg))
    old = _clean_history(spark, base)
    if history_path:
        return save_report(spark, row, history_path, seed_history=old)
    return upsert(old, report_rows_as_history(row))


def report_request_parse(spark, base) -> DataFrame:
    """Raw run requests to (request_id, report_end, valid, save)."""
    from fleetpulse.sources.requests import parse_requests
    from fleetpulse.sources.samples import read_requests

    return parse_requests(read_requests(spark, base)).drop("reason")


def report_backfill(spark, base, history_path=None, extract_path=None, rejected_path=None,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Weekly reports for every valid requested date, saved ones upserted into history.

    Each distinct date that any valid request asks to save is computed once,
    all of them in one job. The history table at history_path gets the new rows,
    the extract at extract_path is refreshed, and invalid requests are added to
    rejected_path with the reason. Each defaults to a new folder under the
    checkpoint folder. Returns the history after the run.
    """
    from fleetpulse.sources.history import save_report
    from fleetpulse.sources.requests import parse_requests
    from fleetpulse.sources.samples import read_requests

    parsed = parse_requests(read_requests(spark, base))
    add_missing(parsed.filter(~F.col("valid")), rejected_path or run_folder(spark, "rejected-requests"))
    ends = parsed.filter("valid AND save").select(F.unix_micros("report_end").alias(R.E)).distinct()
    rows = _drop_end(weekly_report_rows(spark, base, ends, cfg))
    history_path, extract_path = history_path or run_folder(spark, "history"), extract_path or run_folder(spark, "extract")
    return save_report(spark, rows, history_path, extract_path, seed_history=_clean_history(spark, base))


def report_run_outcomes(spark, base, rejected_path=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """What becomes of each run request: rejected and why, computed only or saved, and how much of its week has data.

    Rejected requests are added to rejected_path, by default a new folder under the checkpoint folder, with the reason.
    """
    from fleetpulse.plans.audit import run_outcomes
    from fleetpulse.sources.requests import parse_requests
    from fleetpulse.sources.samples import read_requests

    parsed = parse_requests(read_requests(spark, base))
    add_missing(parsed.filter(~F.col("valid")), rejected_path or run_folder(spark, "rejected-requests"))
    return run_outcomes(parsed, read_samples(spark, base), cfg.hours)


def report_diff(spark, base, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every figure of the saved reports beside the one recomputed from the samples, for all their dates in one job."""
    from fleetpulse.plans.audit import report_diff as diff
    from fleetpulse.sources.history import latest_per_date, report_rows_as_history, typed_history
    from fleetpulse.sources.samples import read_saved_reports

    # Of a date's rows, the one saved last counts.
    saved = read_saved_reports(spark, base).withColumn("_stored", F.struct("saved_at", "report_id"))
    stored = latest_per_date(typed_history(saved))
    ends = stored.select((F.unix_date("Date").cast("long") * F.lit(DAY_US)).alias(R.E))
    return diff(stored, report_rows_as_history(_drop_end(weekly_report_rows(spark, base, ends, cfg))))


def week_over_week_changes(spark, base) -> DataFrame:
    """Each report figure beside its value in the previous report, with change and ratio."""
    from fleetpulse.config import FIGURE_COLUMNS

    from pyspark.sql import Window

    hist = _clean_history(spark, base)
    # One row per report week: a window over the whole history is small, bounded work.
    ranked = hist.withColumn("rank", F.row_number().over(Window.orderBy("Date")))
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in FIGURE_COLUMNS])
    )
    longf = ranked.select("rank", "Date", stack.alias("m")).select("rank", "Date", "m.measure", "m.value")
    prev = longf.select((F.col("rank") + 1).alias("rank"), "measure", F.col("value").alias("previous"))
    out = longf.join(prev, ["rank", "measure"], "left")
    return out.select(
        "Date",
        "measure",
        "value",
        "previous",
        (F.col("value") - F.col("previous")).alias("change"),
        F.when(F.col("previous") != 0, F.col("value") / F.col("previous")).alias("ratio"),
    )


# ---------------------------------------------------------------- step-level analyses


def _analysis(fn, spark, base, report_end, cfg, **kw):
    return fn(read_samples(spark, base), utc_micros(report_end), cfg, **kw)


def subscriptions_by_domain(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """External subscription series per domain in the 3 hours before each hourly instant."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.subscriptions_by_domain, spark, base, report_end, cfg)


def adopters_by_domain(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Subscription series per domain on clusters with a healthy platform and package, 3-hour windows."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.adopters_by_domain, spark, base, report_end, cfg)


def installs_by_domain(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters per (domain, package name) running it healthy and unretired on the platform, 3-hour windows."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.installs_by_domain, spark, base, report_end, cfg)


def platform_components_by_cluster(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Healthy, unretired platform component names per cluster, hourly."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.platform_components_by_cluster, spark, base, report_end, cfg)


def packages_by_cluster(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Healthy, unretired package names per platform cluster, hourly."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.packages_by_cluster, spark, base, report_end, cfg)


def clusters_by_platform_version(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters per healthy, unretired platform version, hourly."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.clusters_by_platform_version, spark, base, report_end, cfg)


def _fleet_mean(spark, base, report_end, cfg, gauge, with_platform):
    from fleetpulse.plans import analyses as A

    return A.fleet_mean(read_samples(spark, base), utc_micros(report_end), gauge, with_platform, cfg)


def platform_mean_cpu_capacity(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly fleet mean CPU capacity per series on clusters running the platform."""
    return _fleet_mean(spark, base, report_end, cfg, "cpu_capacity", True)


def platform_mean_nodes(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly fleet mean node count per node series on clusters running the platform."""
    return _fleet_mean(spark, base, report_end, cfg, "nodes", True)


def platform_mean_ram(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly fleet mean memory in use (GiB) per series on clusters running the platform."""
    return _fleet_mean(spark, base, report_end, cfg, "ram", True)


def no_platform_mean_cpu_capacity(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly fleet mean CPU capacity per series on clusters without the platform."""
    return _fleet_mean(spark, base, report_end, cfg, "cpu_capacity", False)


def no_platform_mean_nodes(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly fleet mean node count per node series on clusters without the platform."""
    return _fleet_mean(spark, base, report_end, cfg, "nodes", False)


def no_platform_mean_ram(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Hourly fleet mean memory in use (GiB) per series on clusters without the platform."""
    return _fleet_mean(spark, base, report_end, cfg, "ram", False)


def instant_variants(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The domain, adoption, install, component, version and capacity analyses at single instants."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.instant_variants, spark, base, report_end, cfg)


def coarse_step_variants(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The platform and no-platform fleet means on a 30-minute step grid."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.coarse_step_variants, spark, base, report_end, cfg)


def presence_variants(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """One-hour presence counts of domains, platform and package series, and platform version steps."""
    from fleetpulse.plans import analyses as A

    return _analysis(A.presence_variants, spark, base, report_end, cfg)


# ---------------------------------------------------------------- series operators

DEFAULT_START = "2024-01-01"


def step_grid(spark, base, start=DEFAULT_START, end=DEFAULT_END, step: int = 300, lookback: int = 300) -> DataFrame:
    """Every series resampled onto the step grid in (start, end]."""
    from fleetpulse.operators.grid import step_grid as grid

    return grid(read_samples(spark, base), start, end, step, lookback)


def instant_read(spark, base, t=DEFAULT_END, offset: int = 0, lookback: int = 300) -> DataFrame:
    """Each series' latest sample at instant t, shifted back by offset seconds."""
    from fleetpulse.operators.grid import instant_read as read

    return read(read_samples(spark, base), t, offset, lookback)


def series_unless(spark, base, left_metric="csv_succeeded", right_metric="csv_abnormal", on=("_id", "name"),
                  start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Left-metric series at each step without a right-metric series matching on the `on` labels."""
    from fleetpulse.operators.vector import series_unless as unless

    return unless(read_samples(spark, base), left_metric, right_metric, start, end, on=list(on) if on else None)


def group_left_match(spark, base, left_metric="cluster:capacity_cpu_cores:sum",
                     right_metric="cluster:cpu_usage_cores:sum", carry=("prometheus",), start=DEFAULT_START,
                     end=DEFAULT_END, right_top1: bool = False) -> DataFrame:
    """Each left series plus its cluster's single right series at every step, carrying labels.

    The job fails if a cluster has two right series at one step. With
    right_top1 the right side is first reduced to its top series per cluster and step.
    """
    from fleetpulse.operators.vector import group_left_match as match

    return match(read_samples(spark, base), left_metric, right_metric, start, end, carry=list(carry),
                 right_top1=right_top1)


def series_window_read(spark, base, metric="csv_succeeded", t=DEFAULT_END, tests=(), window: int = 3600, step: int = 300,
                       offset: int = 0) -> DataFrame:
    """Mean of each series that passes all label tests over the window before t, shifted back by offset seconds."""
    from fleetpulse.operators.vector import series_window_read as read

    return read(read_samples(spark, base), metric, t, tests, window, step, offset)


def fleet_mean_per_step(spark, base, metric="cluster:capacity_cpu_cores:sum", start=DEFAULT_START,
                        end=DEFAULT_END) -> DataFrame:
    """Mean of all series of a metric at each step, with the series count."""
    from fleetpulse.operators.vector import fleet_mean_per_step as mean

    return mean(read_samples(spark, base), metric, start, end)


def label_match_filter(spark, base, metric="subscription_labels", label="email_domain",
                       pattern=DEFAULT.internal_domains, negate: bool = False, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Sample rows whose label fully matches (or, negated, does not match) a pattern."""
    from fleetpulse.operators.vector import label_match_filter as lmf

    return lmf(read_samples(spark, base), metric, label, pattern, start, end, negate)


def topk_series(spark, base, metric="csv_succeeded", name_pattern=".*", k: int = 1, start=DEFAULT_START,
                end=DEFAULT_END) -> DataFrame:
    """Per step and cluster, the k highest-valued series of a metric among names matching a pattern."""
    from fleetpulse.operators.vector import topk_series as topk

    return topk(read_samples(spark, base), metric, name_pattern, start, end, k)


def package_name_versions(spark, base) -> DataFrame:
    """Distinct component names split into package and version, flagged when the platform."""
    from fleetpulse.functions import full_match, label_value, package_name, split_version

    s = read_samples(spark, base).filter(F.col("metric").isin(C.CSV_SUCCEEDED, C.CSV_ABNORMAL))
    names = s.select(label_value("name").alias("name")).filter(F.col("name").isNotNull()).distinct()
    return names.select(
        "name",
        package_name("name").alias("package"),
        split_version("name").alias("version"),
        full_match("name", DEFAULT.platform_names).alias("platform"),
    )


# ---------------------------------------------------------------- saved responses


def response_decode(spark, base, quarantine_path=None, counts_path=None) -> DataFrame:
    """Result rows of every valid, successful saved response body.

    Responses whose body is not valid JSON are added to quarantine_path, and the
    number of bodies per status to counts_path; a rerun adds nothing. Both default
    to new folders under the checkpoint folder.
    """
    from fleetpulse.sources.responses import decode_responses
    from fleetpulse.sources.samples import read_responses

    decoded = decode_responses(read_responses(spark, base))
    _write_bodies(spark, decoded, quarantine_path, counts_path)
    return decoded.rows.select(
        "measure", "report_end", "hour", "kind", "attempt", "eval_ts", "_id", "email_domain", "name", "version",
        "reason", "value_text", "value",
    )


def response_measures(spark, base) -> DataFrame:
    """Hourly measures from the last successful range response, else the point response."""
    from fleetpulse.sources.responses import response_measures as measures
    from fleetpulse.sources.samples import read_responses

    return measures(read_responses(spark, base))


def _write_bodies(spark, decoded, quarantine_path, counts_path) -> None:
    add_missing(decoded.quarantine, quarantine_path or run_folder(spark, "invalid-responses"))
    add_missing(decoded.status_counts, counts_path or run_folder(spark, "response-counts"))


def response_outcomes(spark, base, quarantine_path=None, counts_path=None) -> DataFrame:
    """Per weekly run, measure and hour: how the query attempts ended, and which response supplied the data.

    Invalid bodies and the number of bodies per status are written as response_decode does, repeated rows once.
    """
    from fleetpulse.sources.responses import decode_responses, response_outcomes as outcomes
    from fleetpulse.sources.samples import read_responses

    responses = read_responses(spark, base)
    _write_bodies(spark, decode_responses(responses.distinct()), quarantine_path, counts_path)
    return outcomes(responses)


def response_weekly_report(spark, base, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The weekly report of every run in the saved responses, from the measures that these hold."""
    from fleetpulse.sources.samples import read_responses

    ends = read_responses(spark, base).select(F.unix_micros("report_end").alias(R.E)).distinct()
    long = response_measures(spark, base).select(
        F.unix_micros("report_end").alias(R.E), "measure", "hour", "_id", "email_domain", "name", "version",
        F.nanvl("value", F.lit(None).cast("double")).alias("value"),
    )
    return _drop_end(R.report_rows(ends, long, cfg))


# ---------------------------------------------------------------- feed landing and fleet views


def sample_landing(spark, base, path=None, quarantine_path=None) -> DataFrame:
    """The raw feed as clean, deduplicated rows partitioned by metric and day.

    The rows that the table at path lacks are added to it, so a rerun, also after a
    run that stopped half-way or on a grown feed, gives one row per sample; it is
    then read back. Rejected rows are added to quarantine_path. Both default to
    new folders under the checkpoint folder.
    """
    from fleetpulse.sources.landing import land_samples, write_landed
    from fleetpulse.streaming.landing import LandingSink, has_data, read_landed

    landed = land_samples(read_samples(spark, base))
    path = path or run_folder(spark, "landed")
    new = not has_data(spark, path)
    write_landed(LandingSink(path, "").new_rows(spark, landed.rows), path)
    add_missing(landed.rejected, quarantine_path or run_folder(spark, "rejected-samples"))
    return read_landed(spark, path, written_once=new)


def sample_quality_summary(spark, base) -> DataFrame:
    """Raw rows and counts of each kind of dirt, per metric and day."""
    from fleetpulse.plans.fleet import sample_quality_summary as summary

    return summary(read_samples(spark, base))


def cluster_lifetimes(spark, base) -> DataFrame:
    """First and last sample time of each cluster, and how much it reported."""
    from fleetpulse.plans.fleet import cluster_lifetimes as lifetimes

    return lifetimes(read_samples(spark, base))


def approx_series_cardinality(spark, base) -> DataFrame:
    """Approximate distinct series per metric and day."""
    from fleetpulse.plans.fleet import approx_series_cardinality as card

    return card(read_samples(spark, base))


def domain_cluster_counts(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                          cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters per external customer domain for each weekly report end, in one job."""
    from fleetpulse.plans.fleet import domain_cluster_counts as counts

    m = MS.hourly_measures(read_samples(spark, base), weekly_ends(first_end, last_end), cfg)
    out = counts(m.m1)
    return out.select(F.timestamp_micros(R.E).alias("report_end"), "email_domain", "clusters")


def package_adoption_trend(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                           cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters running each package week by week, and those on its greatest version."""
    from fleetpulse.plans.fleet import package_adoption_trend as trend

    long = _written_measures(spark, base, weekly_ends(first_end, last_end), cfg)
    ov = R.operator_versions(R.ReportSets(long), cfg)
    return trend(ov).select(F.timestamp_micros(R.E).alias("report_end"), "package", "clusters", "latest_clusters")


def approx_customer_counts(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Approximate customer and cohort counts for a report end."""
    from fleetpulse.plans.fleet import approx_customer_counts as approx

    cols = ["total_customers", "olm_customers", "olm_clusters", "optional_clusters"]
    return _single_row(spark, approx(_long(spark, base, report_end, cfg)), report_end, cols, cols)


def usage_anomalies(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cluster-hours whose CPU or memory use departs sharply from the cluster's usual level."""
    from fleetpulse.plans.fleet import usage_anomalies as anomalies

    gauges = materialize(_measures(spark, base, report_end, cfg).gauges, "gauges")
    return anomalies(gauges).drop(R.E)


def adoption_forecast(spark, base, horizon: int = 4) -> DataFrame:
    """Linear-trend forecast of customer, cluster and package figures from the history."""
    from fleetpulse.plans.fleet import adoption_forecast as forecast

    return forecast(_clean_history(spark, base), horizon)


# ---------------------------------------------------------------- streaming


def sample_stream_landing(spark, base, work_path=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the sample feed continuously (run here until the available files are done).

    work_path (default: a new folder under the checkpoint dir) holds the
    landed table, quarantine and stream checkpoint; rerunning with the same
    work_path resumes without loss or duplicates.
    """
    from fleetpulse.streaming.landing import batches_landed, read_landed, run_landing_stream

    work = (work_path or run_folder(spark, "landing")).rstrip("/")
    run_landing_stream(spark, base, f"{work}/landed", f"{work}/checkpoint", f"{work}/quarantine",
                       file_glob="samples.parquet", max_files_per_trigger=max_files_per_trigger)
    return read_landed(spark, f"{work}/landed", batches_landed(spark, f"{work}/landed") == 1)


def stream_hourly_measures(spark, base, report_end=DEFAULT_END, work_path=None, cfg: ReportConfig = DEFAULT,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly measures for report_end kept current by a stream of samples."""
    from fleetpulse.streaming.measures import current_measures, run_measures_stream

    work = (work_path or run_folder(spark, "measures")).rstrip("/")
    run_measures_stream(spark, base, work, _one_end(report_end), cfg, file_glob="samples.parquet",
                        max_files_per_trigger=max_files_per_trigger)
    return _drop_end(current_measures(spark, f"{work}/measures"))


def stream_weekly_report(spark, base, report_ends=(DEFAULT_END, "2024-01-15", "2024-01-22", DEFAULT_LAST_END),
                         work_path=None, history_path=None, extract_path=None, cfg: ReportConfig = DEFAULT,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly report rows for the listed report ends, kept current by a stream of samples.

    Each batch upserts the rows of the weeks it changed into the history
    table (default: inside work_path); the result is those rows as stored.
    """
    from fleetpulse.sources.history import read_history_table, save_report
    from fleetpulse.streaming.measures import current_measures, run_measures_stream

    work = (work_path or run_folder(spark, "report")).rstrip("/")
    history = history_path or f"{work}/history"
    ends = sorted(utc_micros(e) for e in report_ends)
    run_measures_stream(spark, base, work, ends, cfg, file_glob="samples.parquet",
                        max_files_per_trigger=max_files_per_trigger, history_path=history,
                        extract_path=extract_path, seed=lambda session: _clean_history(session, base))
    # Weeks no batch touched still get their (empty) row.
    stored = read_history_table(spark, history)
    have = set() if stored is None else {utc_micros(r["Date"]) for r in stored.select("Date").collect()}
    missing = [e for e in ends if e not in have]
    if missing:
        cur = current_measures(spark, f"{work}/measures") if _exists(spark, f"{work}/measures/rows") else None
        if cur is None:
            cur = spark.createDataFrame([], "report_end_us long, measure string, hour int, _id string, "
                                            "email_domain string, name string, version string, value double")
        save_report(spark, R.report_rows(ends_table(spark, missing), cur, cfg).drop(R.E), history, extract_path,
                    seed_history=_clean_history(spark, base))
    saved = read_history_table(spark, history)
    wanted = spark.createDataFrame([(e,) for e in ends], "e long")
    out = saved.join(wanted, F.unix_date("Date").cast("long") * F.lit(DAY_US) == F.col("e"), "left_semi")
    from fleetpulse.config import REPORT_COLUMNS

    cols = [F.date_format("Date", "M/d/yyyy").alias("Date")] + [F.col(c).cast(t).alias(c) for c, t in REPORT_COLUMNS[1:]]
    return out.select(*cols)


def _exists(spark, path) -> bool:
    from fleetpulse.streaming.landing import exists

    return exists(spark, path)


def cohort_membership_changes(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                              cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Clusters entering, leaving and staying in each cohort from one week to the next.

    The week before first_end is computed too, so the first listed week is
    compared with real data.
    """
    week = 7 * DAY_US
    ends = weekly_ends(utc_micros(first_end) - week, last_end)
    long = _written_measures(spark, base, ends, cfg)
    out = R.cohort_membership_changes(R.ReportSets(long), week).filter(F.col(R.E).isin(ends[1:]))
    return out.select(F.timestamp_micros(R.E).alias("report_end"), "cohort", "clusters", "entered", "left",
                      "stayed")


def package_upgrades(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Package upgrades seen in the week: a retired old version beside an active new one."""
    return _drop_end(R.package_upgrades(_sets(spark, base, report_end, cfg)))


def customer_adoption_journey(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                              cfg: ReportConfig = DEFAULT) -> DataFrame:
    """When each external customer was first seen, first ran the platform and first ran a package beside it."""
    from fleetpulse.plans.adoption import adoption_journey

    ends = weekly_ends(first_end, last_end)
    return adoption_journey(_written_measures(spark, base, ends, cfg, [C.SUBSCRIPTION, C.CSV_SUCCEEDED]))


def version_rollout(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """How fast each package version spreads over customers' clusters, day by day from its first appearance."""
    from fleetpulse.plans.adoption import version_rollout as rollout

    return rollout(R.ReportSets(_written_measures(spark, base, weekly_ends(first_end, last_end), cfg)))


def install_failures(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Components that fail to install: clusters affected per reason, for how long, and how many recovered."""
    from fleetpulse.plans.adoption import install_failures as failures

    return failures(read_samples(spark, base), utc_micros(report_end), cfg)


def customer_usage(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """What each external customer's clusters used per week, and how much of it went to workloads."""
    from fleetpulse.plans.adoption import customer_usage as usage

    long = MS.hourly_measures_long(read_samples(spark, base), weekly_ends(first_end, last_end), cfg)
    return usage(R.ReportSets(long)).select(F.timestamp_micros(R.E).alias("report_end"), "*").drop(R.E)


def adopter_retention(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Of the customers who started using packages in a given week, how many still do in each later week."""
    from fleetpulse.plans.adoption import adopter_retention as retention

    ends = weekly_ends(first_end, last_end)
    long = MS.hourly_measures_long(read_samples(spark, base), ends, cfg, PRESENCE_METRICS)
    found = retention(R.ReportSets(long), ends[-1] if ends else 0)
    times = [F.timestamp_micros(c).alias(name) for c, name in (("start", "start"), (R.E, "report_end"))]
    return found.select(*times, "started", "active", "returned", "share")


def package_footprint(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Size and load of the clusters that run each package, beside the platform clusters that don't."""
    from fleetpulse.plans.adoption import package_footprint as footprint

    return _drop_end(footprint(_sets(spark, base, report_end, cfg, REPORT_METRICS).written()))


def package_pairs(spark, base, report_end=DEFAULT_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Which packages customers run together on a cluster, and how much more often than chance."""
    from fleetpulse.plans.adoption import package_pairs as pairs

    return _drop_end(pairs(materialize(_versions(spark, base, report_end, cfg), "versions")))


def _customer_hours(spark, base, ends: Ends, cfg) -> DataFrame:
    long = _written_measures(spark, base, ends, cfg, [C.SUBSCRIPTION])
    return long.filter(F.col("measure") == "email_clusters").select(R.E, "hour", "_id", "email_domain")


def customer_domain_spellings(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END,
                              cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Customers counted more than once, or internal ones counted at all, because their domain is written differently."""
    from fleetpulse.plans.customers import domain_spellings

    return domain_spellings(_customer_hours(spark, base, weekly_ends(first_end, last_end), cfg), cfg)


def customer_churn_risk(spark, base, first_end=DEFAULT_END, last_end=DEFAULT_LAST_END, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Which customers are likely to vanish from the fleet next week, learned from the weeks before."""
    from fleetpulse.plans.customers import churn_risk

    ends = weekly_ends(first_end, last_end)
    risks = churn_risk(_customer_hours(spark, base, ends, cfg), *((ends[0], ends[-1]) if ends else (0, 0)))
    return risks.select(F.timestamp_micros(R.E).alias("report_end"), "email_domain", "risk", "gone")


def sample_rollup(spark, base, path=None, landed_path=None) -> DataFrame:
    """All samples as one row per series and hour, the small table that long-term charts read.

    The feed is landed first, so deliveries may come in parts and more than once. Hours
    that gained samples are updated in the table at path. Both paths default to new
    folders under the checkpoint folder.
    """
    from fleetpulse.sources.rollup import hourly_rollup, read_rollup, update_rollup

    path = path or run_folder(spark, "rollup")
    new = not _exists(spark, path)
    update_rollup(spark, hourly_rollup(sample_landing(spark, base, landed_path)), path)
    return read_rollup(spark, path, written_once=new)
