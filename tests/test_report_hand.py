"""The weekly report on the hand-built fleet, checked against values worked out on paper."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fixtures import EXPECTED_REPORT, T, hand_samples
from fleetpulse.config import DEFAULT, REPORT_NAMES
from fleetpulse.functions.timefmt import DAY_US, utc_micros
from fleetpulse.plans import measures as MS
from fleetpulse.plans import report as R


def _report(spark, samples, cfg=DEFAULT):
    return R.weekly_reports(spark, samples, [utc_micros(T)], cfg).drop(R.E).collect()[0].asDict()


def test_hand_report_matches_paper(spark):
    got = _report(spark, hand_samples(spark))
    assert list(got) == REPORT_NAMES
    for k, want in EXPECTED_REPORT.items():
        if isinstance(want, float):
            assert got[k] == pytest.approx(want, abs=1e-6), k
        else:
            assert got[k] == want, k


def test_numeric_version_order_changes_latest_share(spark):
    got = _report(spark, hand_samples(spark), DEFAULT.with_(version_order="numeric"))
    assert got["latest_version"] == pytest.approx(60.0)


def test_cohorts(spark):
    long = MS.hourly_measures_long(hand_samples(spark), [utc_micros(T)])
    coh = R.cohorts_from_sets(R.ReportSets(long))
    got = {(r.cohort, r.hour, r._id) for r in coh.collect()}
    want = {(c, h, i) for h in (0, 1) for c, ids in (("platform", "c1 c2 c3"), ("optional", "c1 c3 c6"))
            for i in ids.split()}
    assert got == want


def test_report_ignores_row_order_and_repeats(spark):
    s = hand_samples(spark)
    shuffled = s.unionByName(s).repartition(7).orderBy(F.rand(3))
    a, b = _report(spark, s), _report(spark, shuffled)
    for k in REPORT_NAMES:
        if isinstance(a[k], float):
            assert math.isclose(a[k], b[k], rel_tol=1e-12), k
        else:
            assert a[k] == b[k], k


def test_empty_week_keeps_its_row(spark):
    empty = hand_samples(spark).limit(0)
    got = _report(spark, empty)
    assert got["Date"] == "1/8/2024"
    assert got["total_customers"] == 0 and got["olm_clusters"] == 0 and got["clusters_one"] == 0
    assert got["avg_cpu_olm_clusters"] is None and got["latest_version"] is None


def test_no_retired_rows_still_reports(spark):
    s = hand_samples(spark).filter(F.col("metric") != "csv_abnormal")
    got = _report(spark, s)
    assert got["olm_clusters"] == 4
    assert got["optional_clusters"] == 3


def test_internal_patterns():
    from fleetpulse.functions.patterns import anchored
    import re

    p = re.compile(anchored(DEFAULT.internal_domains).replace(r"\z", r"\Z"))
    for d in ["internal.example", "internalXexample", "corp.example", "eu.corp.example"]:
        assert p.match(d), d
    for d in ["a.internal.example", "notcorp.example", ""]:
        assert not p.match(d), d


def test_range_report_equals_single_weeks(spark):
    s = hand_samples(spark)
    ends = [utc_micros("2024-01-01"), utc_micros(T)]
    rows = {r["Date"]: r.asDict() for r in R.weekly_reports(spark, s, ends).drop(R.E).collect()}
    assert rows["1/1/2024"]["total_customers"] == 0
    single = _report(spark, s)
    for k in REPORT_NAMES:
        if isinstance(single[k], float):
            assert rows["1/8/2024"][k] == pytest.approx(single[k]), k
        else:
            assert rows["1/8/2024"][k] == single[k], k


def test_package_upgrades_on_hand_fleet(spark):
    from fixtures import labels, sample, HOUR0
    from fleetpulse.sources.samples import SAMPLES_SCHEMA

    # c3 retires mq.v0.5.0; give it an active mq.v0.6.0 in hour 0 only.
    extra = spark.createDataFrame([sample("csv_succeeded", labels(_id="c3", name="mq.v0.6.0"), HOUR0, 1)],
                                  SAMPLES_SCHEMA)
    long = MS.hourly_measures_long(hand_samples(spark).unionByName(extra), [utc_micros(T)])
    got = [tuple(r) for r in R.package_upgrades(R.ReportSets(long)).drop(R.E).collect()]
    assert got == [("c3", "mq", "v0.5.0", "v0.6.0", 0, 0, 1)]


def test_a_rollback_is_no_upgrade(spark):
    from fixtures import labels, sample, HOUR0
    from fleetpulse.sources.samples import SAMPLES_SCHEMA

    extra = spark.createDataFrame([sample("csv_succeeded", labels(_id="c3", name="mq.v0.4.0"), HOUR0, 1)], SAMPLES_SCHEMA)
    long = MS.hourly_measures_long(hand_samples(spark).unionByName(extra), [utc_micros(T)])
    assert R.package_upgrades(R.ReportSets(long)).count() == 0


def test_any_number_of_report_ends(spark):
    """A report for every day of three years, in one plan of fixed size."""
    ends = lambda first, last: spark.range(first, last).select((F.lit(utc_micros(T)) + F.col("id") * F.lit(DAY_US)).alias(R.E))
    samples = hand_samples(spark)
    reports = R.weekly_reports(spark, samples, ends(-1000, 100))
    rows = {r[R.E]: r for r in reports.collect()}
    assert len(rows) == 1100
    for days in (-400, 0, 3, 6, 7, 99):
        end = utc_micros(T) + days * DAY_US
        assert list(rows[end]) == pytest.approx(list(R.weekly_reports(spark, samples, [end]).first()))
    size = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert size(reports) == size(R.weekly_reports(spark, samples, ends(0, 2)))
