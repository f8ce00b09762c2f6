"""Customers' domains, churn, packages that share clusters, and the hourly rollup."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from fixtures import T, labels, sample
from fleetpulse import jobs
from fleetpulse.plans.customers import WEEK_US, churn_risk, domain_spellings, plain_domain
from fleetpulse.sources.samples import SAMPLES_SCHEMA

M1 = "report_end_us long, hour int, _id string, email_domain string"


def test_spellings_of_one_customer(spark):
    """Domains made up for the test: case, outer white space and composed letters don't part a customer."""
    seen = [("a", "Café.example"), ("b", "café.example "), ("b", "cafe.example"), ("a", "café.example"), (None, "cafe.example"),
            ("c", "EU.Corp.example "), ("c", " "), ("d", None)]
    rows = [(0, h, i, d) for h in (0, 1) for i, d in seen]
    found = {r.email_domain: tuple(r)[1:] for r in domain_spellings(spark.createDataFrame(rows, M1)).collect()}
    cafe = "café.example"
    assert found == {
        "Café.example": (cafe, 3, 1, 2, False),
        "café.example ": (cafe, 3, 1, 2, False),
        cafe: (cafe, 3, 1, 2, False),
        "cafe.example": ("cafe.example", 1, 1, 1, False),
        "EU.Corp.example ": ("eu.corp.example", 1, 1, 1, True),
        " ": (None, 2, 1, 2, False),
        None: (None, 2, 1, 2, False),
    }
    assert plain_domain("Å\t") == plain_domain("Å") == "å"


def test_churn_is_learnt_from_earlier_weeks_only(spark):
    """Customers with one cluster vanish after a week, those with four stay."""
    rows = []
    for week in range(1, 5):
        rows += [(week * WEEK_US, 3, f"{week}-{i}", f"small-{week}-{i}") for i in range(10)]
        rows += [(week * WEEK_US, 3, f"{i}-{c}", f"large-{i}") for i in range(10) for c in range(4)]
    risks = churn_risk(spark.createDataFrame(rows, M1), WEEK_US, 4 * WEEK_US).collect()
    assert {r.report_end_us // WEEK_US for r in risks} == {2, 3, 4} and len(risks) == 60
    for r in risks:
        small = r.email_domain.startswith("small")
        assert (r.risk > 0.8) if small else (r.risk < 0.2)
        assert r.gone is (None if r.report_end_us == 4 * WEEK_US else small)
    shorter = churn_risk(spark.createDataFrame([r for r in rows if r[0] <= 3 * WEEK_US], M1), WEEK_US, 3 * WEEK_US).collect()
    known = {(r.report_end_us, r.email_domain): r.risk for r in risks}
    assert all(known[r.report_end_us, r.email_domain] == r.risk for r in shorter)


def test_churn_risk_ranks_customers(spark, data_root):
    weeks = jobs.customer_churn_risk(spark, os.path.join(data_root, "sf0.1")).filter("gone IS NOT NULL").toPandas().groupby("report_end")
    assert len(weeks) == 2
    for _, week in weeks:
        gone, left = week.risk[week.gone.astype(bool)], week.risk[~week.gone.astype(bool)]
        ahead = sum((left < g).sum() + 0.5 * (left == g).sum() for g in gone)
        assert ahead >= 0.6 * len(gone) * len(left)


def test_rollup_of_several_deliveries(spark, scratch):
    at = lambda minutes: T - dt.timedelta(minutes=minutes)
    first = [sample("m", labels(_id="a"), at(m), v) for m, v in [(0, 1), (59, 2), (60, 4)]]
    late = [sample("m", labels(_id="a"), at(m), v) for m, v in [(30, float("inf")), (0, float("nan")), (0, 1)]]

    def deliver(rows, name):
        spark.createDataFrame(rows, SAMPLES_SCHEMA).write.parquet(f"{scratch}/{name}/samples.parquet")
        return jobs.sample_rollup(spark, f"{scratch}/{name}", f"{scratch}/rollup", f"{scratch}/landed")

    assert sorted(tuple(r)[3:8] for r in deliver(first, "first").collect()) == [(1, 1, 4.0, 4.0, 4.0), (2, 2, 1.0, 2.0, 3.0)]
    assert sorted(tuple(r)[3:8] for r in deliver(late, "late").collect()) == [(1, 1, 4.0, 4.0, 4.0), (4, 2, 1.0, 2.0, 3.0)]
    stored = spark.read.parquet(f"{scratch}/rollup").count()
    again = deliver(first, "again")
    assert spark.read.parquet(f"{scratch}/rollup").count() == stored == 3
    whole = jobs.sample_rollup(spark, _written(spark, first + late, f"{scratch}/whole"))
    assert sorted(map(str, again.collect())) == sorted(map(str, whole.collect()))


def _written(spark, rows, folder):
    spark.createDataFrame(rows, SAMPLES_SCHEMA).write.parquet(f"{folder}/samples.parquet")
    return folder
