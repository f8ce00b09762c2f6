"""Approximate counts against exact ones, anomalies against a brute-force check,
the forecast on an exact line, response decoding, and the variant analyses."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.functions.labels import clean_labels
from fleetpulse.plans.fleet import adoption_forecast, usage_anomalies


def _within(est, exact, rel, small_abs, small_below):
    if exact < small_below:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_approx_series_cardinality(spark, small):
    from fleetpulse.sources.samples import read_samples

    est = {(r.metric, r.day): r.series for r in jobs.approx_series_cardinality(spark, small).collect()}
    s = read_samples(spark, small)
    exact = s.select("metric", F.to_date("ts").alias("day"), clean_labels("labels").alias("l")).distinct() \
        .groupBy("metric", "day").count().collect()
    assert len(exact) == len(est)
    for r in exact:
        assert _within(est[(r.metric, r.day)], r["count"], 0.03, 2, 60), r


def test_approx_customer_counts(spark, small):
    est = jobs.approx_customer_counts(spark, small).collect()[0]
    c = jobs.customer_counts(spark, small).collect()[0]
    k = jobs.cohort_cluster_counts(spark, small).collect()[0]
    for name, exact in [("total_customers", c.total_customers), ("olm_customers", c.olm_customers),
                        ("olm_clusters", k.olm_clusters), ("optional_clusters", k.optional_clusters)]:
        assert _within(est[name], exact, 0.05, 2, 40), name


def test_usage_anomalies_brute_force(spark):
    rows = [(0, "clusters_cpu", "c1", h, 10.0 + (h % 3)) for h in range(20)] + [(0, "clusters_cpu", "c1", 20, 100.0)]
    rows += [(0, "clusters_cpu", "c2", h, 5.0) for h in range(10)]
    rows += [(0, "clusters_cpu", "c3", h, 1.0 + h) for h in range(3)]
    rows += [(0, "clusters_cpu", "steady", h, 8.0 if h else 8.1) for h in range(9)]
    rows += [(0, "clusters_cpu", "short", h, 40.0 if h == 2 else 4.0) for h in range(4)]
    df = spark.createDataFrame(rows, "report_end_us long, measure string, _id string, hour int, value double")
    got = {(r._id, r.hour) for r in usage_anomalies(df).collect()}
    pdf = pd.DataFrame(rows, columns=["e", "measure", "_id", "hour", "value"])
    want = set()
    for cid, g in pdf.groupby("_id"):
        med = g.value.median()
        mad = (g.value - med).abs().median()
        for _, r in g.iterrows():
            if abs(r.value - med) > 3 * max(1.4826 * mad, 0.05 * med):
                want.add((cid, r.hour))
    assert got == want == {("c1", 20), ("short", 2)}


def test_forecast_recovers_a_line(spark):
    start = dt.date(2023, 6, 5)
    rows = [(start + dt.timedelta(weeks=i), 100 + 10 * i) for i in range(8)]
    df = spark.createDataFrame(rows, "Date date, total_customers long")
    out = {r.week_ahead: r for r in adoption_forecast(df, 2, ["total_customers"]).collect()}
    assert out[1].forecast == pytest.approx(180.0) and out[2].forecast == pytest.approx(190.0)
    assert out[1].slope == pytest.approx(10.0) and out[1].Date == start + dt.timedelta(weeks=8)


def test_response_decode_writes_what_it_rejects(spark, small, scratch):
    rows = jobs.response_decode(spark, small, f"{scratch}/rejected", f"{scratch}/counts")
    counts = {r.status: r.bodies for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert sum(counts.values()) == spark.read.parquet(f"{small}/responses.parquet").count()
    assert spark.read.parquet(f"{scratch}/rejected").count() == counts["invalid"] > 0
    assert rows.count() > 0


@pytest.mark.parametrize("name", ["instant_variants", "coarse_step_variants", "presence_variants",
                                  "group_left_match", "point_measures", "measure_gap_fill"])
def test_variants_run(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    assert df.count() > 0


def test_cohort_membership_changes_against_weekly_sets(spark, small):
    out = {(r.report_end, r.cohort): r for r in jobs.cohort_membership_changes(spark, small).collect()}
    weeks = sorted({k[0] for k in out})
    members = {}
    for w in [weeks[0] - dt.timedelta(days=7)] + weeks:
        rows = jobs.hourly_cohorts(spark, small, report_end=w).collect()
        for cohort in ("platform", "optional"):
            members[(w, cohort)] = {r._id for r in rows if r.cohort == cohort}
    for (w, cohort), r in out.items():
        now, before = members[(w, cohort)], members[(w - dt.timedelta(days=7), cohort)]
        assert (r.clusters, r.entered, r.left, r.stayed) == (
            len(now), len(now - before), len(before - now), len(now & before)), (w, cohort)


def test_retention_adds_up_to_the_reports_customers(spark, small):
    active = jobs.adopter_retention(spark, small).groupBy("report_end").agg(F.sum("active").alias("n")).collect()
    reports = jobs.weekly_report_range(spark, small).select(F.to_timestamp("Date", "M/d/yyyy").alias("report_end"), "olm_customers").collect()
    assert {r.report_end: r.n for r in active} == {r.report_end: r.olm_customers for r in reports if r.olm_customers}
