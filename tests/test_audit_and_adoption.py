"""Audits of report runs, failed installs and window reads on rows small enough to check by eye."""

from __future__ import annotations

import datetime as dt

from fixtures import T, labels, sample
from fleetpulse.config import FIGURE_COLUMNS
from fleetpulse.functions.timefmt import DAY_US, utc_micros
from fleetpulse.operators.grid import within_spans
from fleetpulse.operators.vector import series_window_read
from fleetpulse.plans.adoption import install_failures
from fleetpulse.sources.samples import SAMPLES_SCHEMA

SCHEMA = "Date date, " + ", ".join(f"{c} double" for c in FIGURE_COLUMNS)


def _report(spark, *figures):
    day = dt.date(2024, 1, 8)
    return spark.createDataFrame([(day, *figures, *[None] * (len(FIGURE_COLUMNS) - len(figures)))], SCHEMA)


def test_install_failures_count_hours_and_recoveries(spark):
    at = lambda hours: T - dt.timedelta(hours=hours, minutes=2)
    failed = lambda cluster, hour, reason="InstallCheckFailed": sample(
        "csv_abnormal", labels(_id=cluster, name="db.v1", reason=reason) if reason else labels(_id=cluster, name="db.v1"), at(hour), 0)
    rows = [
        failed("a", 5), failed("a", 4), failed("b", 3), failed("c", 3, None), failed("d", 3, "Replaced"),
        sample("csv_succeeded", labels(_id="a", name="db.v2"), at(2), 1),  # recovered with another version
        sample("csv_succeeded", labels(_id="b", name="db.v1"), at(3), 1),  # healthy only in the failing hour
        sample("csv_succeeded", labels(_id="c", name="db.v1"), at(1), float("nan")),
    ]
    found = install_failures(spark.createDataFrame(rows, SAMPLES_SCHEMA), utc_micros(T)).collect()
    assert {tuple(r) for r in found} == {("db", "InstallCheckFailed", 2, 3, 1), ("db", None, 1, 1, 0)}


def test_window_read_tests_labels_and_shifts_back(spark):
    at = lambda minutes: T - dt.timedelta(minutes=minutes)
    rows = [sample("m", labels(_id=i, kind=k), at(m), v)
            for i, k, m, v in [("a", "A|B", 1, 2), ("a", "A|B", 11, 4), ("b", "A", 1, 8), ("a", "A|B", 61, 32)]]
    rows.append(sample("m", labels(_id="c"), at(1), 1))
    feed = spark.createDataFrame(rows, SAMPLES_SCHEMA)
    read = lambda *tests, **kw: {r.labels[0].value: (r.steps, r.mean) for r in series_window_read(feed, "m", T, tests, **kw).collect()}
    assert read() == {"a": (2, 3.0), "b": (1, 8.0), "c": (1, 1.0)}
    assert read(("kind", "=", "A|B")) == {"a": (2, 3.0)}
    assert read(("kind", "=~", "A|B")) == {"b": (1, 8.0)}
    assert read(("kind", "!~", "A|B"), ("kind", "!=", "")) == {"a": (2, 3.0)}
    assert read(("kind", "=", "")) == {"c": (1, 1.0)}
    assert read(offset=3600) == {"a": (1, 32.0)}


def test_only_the_weeks_asked_for_are_read(spark):
    feed = spark.createDataFrame([sample("m", labels(_id="a"), T - dt.timedelta(days=d), 1) for d in range(30)], SAMPLES_SCHEMA)
    end = utc_micros(T)
    assert within_spans(feed, [end, end - 20 * DAY_US], 7 * DAY_US).count() == 14
    assert within_spans(feed, [end, end - 7 * DAY_US], 7 * DAY_US) is feed
