"""Edge cases of the grid, hour slicing, health, folds, ratios, names, bands, gap filling and history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import T, labels, sample
from fleetpulse.config import DEFAULT
from fleetpulse.functions.timefmt import utc_micros
from fleetpulse.operators.grid import step_grid
from fleetpulse.plans import measures as MS
from fleetpulse.plans import report as R
from fleetpulse.sources.samples import SAMPLES_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _series(spark, points, metric="m"):
    rows = [sample(metric, labels(_id="c1"), EPOCH + dt.timedelta(seconds=s), v) for s, v in points]
    return spark.createDataFrame(rows, SAMPLES_SCHEMA)


POINTS = [(0, 1), (10, 1), (290, 0), (300, 2), (301, 3), (1500, 8), (1799, 4)]


@pytest.mark.parametrize("step,want", [(300, {0: 1, 300: 2, 600: 3, 1500: 8, 1800: 4}), (1800, {0: 1, 1800: 4})])
def test_step_grid_latest_in_lookback(spark, step, want):
    g = step_grid(_series(spark, POINTS), -300 * 10**6, 3600 * 10**6, step=step, lookback=300)
    got = {int(r.t.timestamp()): r.value for r in g.collect()}
    assert got == want


def test_equal_ts_takes_larger_value_and_repeats_count_once(spark):
    g = step_grid(_series(spark, [(100, 1), (100, 5), (100, 5)]), 0, 600 * 10**6)
    assert [(int(r.t.timestamp()), r.value) for r in g.collect()] == [(300, 5.0)]


def _measures(spark, rows):
    long = MS.hourly_measures_long(spark.createDataFrame(rows, SAMPLES_SCHEMA), [utc_micros(T)])
    return {r.measure: r for r in long.collect()}, long


def test_health_uses_latest_sample_of_step_and_rejects_nan(spark):
    lab = labels(_id="c1", name="db.v1")
    rows = [
        sample("csv_succeeded", lab, T - dt.timedelta(seconds=200), 1),
        sample("csv_succeeded", lab, T - dt.timedelta(seconds=100), 0),
        sample("csv_succeeded", labels(_id="c2", name="db.v1"), T - dt.timedelta(seconds=100), float("nan")),
    ]
    got, _ = _measures(spark, rows)
    assert "csv_operators" not in got


def test_hour_edges(spark):
    lab = labels(_id="c1", email_domain="a.example")
    rows = [sample("subscription_labels", lab, T + d, 1) for d in
            (dt.timedelta(0), -dt.timedelta(hours=1), dt.timedelta(seconds=1))]
    _, long = _measures(spark, rows)
    assert sorted(r.hour for r in long.collect()) == [0, 1]


def test_gauge_nan_gives_null_and_negative_stays(spark):
    rows = [
        sample("cluster:cpu_usage_cores:sum", labels(_id="c1"), T - dt.timedelta(minutes=2), -3),
        sample("cluster:cpu_usage_cores:sum", labels(_id="c2"), T - dt.timedelta(minutes=2), float("nan")),
    ]
    _, long = _measures(spark, rows)
    got = {r._id: r.value for r in long.collect()}
    assert got == {"c1": -3.0, "c2": None}


def _sets_from(spark, rows):
    schema = "report_end_us long, measure string, hour int, _id string, email_domain string, name string, " \
             "version string, value double"
    return spark.createDataFrame(rows, schema)


def test_fold_and_mean(spark):
    e = utc_micros(T)
    rows = []
    for h, v in enumerate([10.0, 20.0, 30.0, 40.0]):
        rows += [(e, "email_clusters", h, "c1", "a.example", None, None, None),
                 (e, "olm_operators", h, "c1", None, "packageserver", "1", None),
                 (e, "clusters_nodes", h, "c1", None, None, None, v)]
    rs = R.ReportSets(_sets_from(spark, rows))
    mean = R.cohort_means(rs).collect()[0]
    fold = R.cohort_means(rs, DEFAULT.with_(time_agg="fold")).collect()[0]
    assert mean["avg_node_olm_clusters"] == pytest.approx(25.0)
    assert fold["avg_node_olm_clusters"] == pytest.approx(31.25)


def test_ratios_skip_zero_and_missing_divisors(spark):
    e = utc_micros(T)
    rows = [(e, "email_clusters", 0, "c1", "a.example", None, None, None),
            (e, "olm_operators", 0, "c1", None, "packageserver", "1", None),
            (e, "workload_cpu", 0, "c1", None, None, None, 1.0),
            (e, "clusters_cpu", 0, "c1", None, None, None, 0.0),
            (e, "email_clusters", 1, "c1", "a.example", None, None, None),
            (e, "olm_operators", 1, "c1", None, "packageserver", "1", None),
            (e, "workload_ram", 1, "c1", None, None, None, 1.0)]
    got = R.cohort_means(R.ReportSets(_sets_from(spark, rows))).collect()[0]
    assert got["olm_utilization_cpu"] is None and got["olm_utilization_ram"] is None


def test_split_name_version(spark):
    from fleetpulse.functions import package_name, split_version

    df = spark.createDataFrame([("a.v1.2",), ("abc",)], "name string")
    got = [(r.p, r.v) for r in df.select(package_name("name").alias("p"), split_version("name").alias("v")).collect()]
    assert got == [("a", "v1.2"), ("abc", None)]


def test_bucket_edges(spark):
    e = utc_micros(T)
    rows = [(e, f"c{n}", f"p{i}", "1") for n in (1, 2, 5, 6, 9, 10) for i in range(n)]
    ov = spark.createDataFrame(rows, "report_end_us long, _id string, package string, version string")
    got = R.packages_per_cluster_buckets(ov).collect()[0]
    assert [got[c] for c in R.BUCKET_COLUMNS[1:]] == [1, 2, 2, 1]


def test_gap_fill_fills_only_empty_slices(spark):
    e = utc_micros(T)
    window = _sets_from(spark, [(e, "email_clusters", 0, "c1", "a", None, None, None)])
    point = _sets_from(spark, [(e, "email_clusters", 0, "c2", "a", None, None, None),
                               (e, "email_clusters", 1, "c1", "a", None, None, None)])
    got = {(r.hour, r._id, r.source) for r in MS.gap_fill(window, point).collect()}
    assert got == {(0, "c1", "window"), (1, "c1", "point")}


def test_request_parsing(spark):
    from fleetpulse.sources.requests import parse_requests

    # Made-up run requests with dirty arguments.
    rows = [(1, " 01082024 ", "y"), (2, "02302024", "yes"), (3, "1082024", "Y"), (4, "2024-01-08", None),
            (5, "01152024", "")]
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), d, s) for i, d, s in rows],
        "request_id long, requested_at timestamp, date_arg string, save_arg string")
    got = {r.request_id: (r.valid, r.save) for r in parse_requests(df).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, False), 4: (False, False), 5: (True, False)}


def test_group_left_match_strict_and_top1(spark):
    from pyspark.errors import PySparkException

    from fleetpulse.operators.vector import group_left_match

    # Made-up cluster with one left series and two right series at the same step.
    ts = T - dt.timedelta(minutes=2)
    rows = [sample("left", labels(_id="c1", k="a"), ts, 1),
            sample("right", labels(_id="c1", prometheus="p1"), ts, 10),
            sample("right", labels(_id="c1", prometheus="p2"), ts, 20),
            sample("left", labels(_id="c2"), ts, 1)]
    df = spark.createDataFrame(rows, SAMPLES_SCHEMA)
    start, end = T - dt.timedelta(hours=1), T
    with pytest.raises(PySparkException):
        group_left_match(df, "left", "right", start, end, carry=["prometheus"]).collect()
    got = group_left_match(df, "left", "right", start, end, carry=["prometheus"], right_top1=True).collect()
    assert [(sorted((x.name, x.value) for x in r.labels), r.value) for r in got] == [
        ([("_id", "c1"), ("k", "a"), ("prometheus", "p2")], 21.0)]


def test_days_and_dates_ignore_session_time_zone(spark):
    from fleetpulse.functions.timefmt import format_report_date, parse_report_date, utc_day

    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 30, tzinfo=dt.timezone.utc), "01082024")],
                               "ts timestamp, arg string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_day("ts").alias("d"), format_report_date(parse_report_date("arg")).alias("f"),
                      F.unix_micros(parse_report_date("arg")).alias("us")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2024, 1, 7) and r.f == "1/8/2024" and r.us == utc_micros("2024-01-08")


def test_label_matching_treats_absent_as_empty(spark):
    from fleetpulse.functions import full_match, label_equals

    df = spark.createDataFrame([("packageserver-v2",), ("xpackageserver",), (None,)], "name string")
    got = df.select(full_match("name", "packageserver.*").alias("m"), full_match("name", "|packageserver.*").alias("e"),
                    label_equals("name", "").alias("q")).collect()
    assert [(r.m, r.e, r.q) for r in got] == [(True, True, False), (False, False, False), (False, True, True)]
