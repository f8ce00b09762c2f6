"""History jobs: extract round trip, idempotent merge, backfill saving."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.config import COUNT_COLUMNS, REPORT_NAMES


def test_export_round_trips(spark, small):
    lines = sorted(jobs.history_export(spark, small).collect(), key=lambda r: r.line_no)
    assert lines[0].line == ",".join(REPORT_NAMES)
    assert [r.line_no for r in lines] == list(range(len(lines)))
    hist = {r.Date: r.asDict() for r in jobs._clean_history(spark, small).collect()}
    dates = []
    for r in lines[1:]:
        cells = r.line.split(",")
        assert len(cells) == len(REPORT_NAMES)
        m, d, y = (int(x) for x in cells[0].split("/"))
        day = dt.date(y, m, d)
        dates.append(day)
        for name, cell in zip(REPORT_NAMES[1:], cells[1:]):
            want = hist[day][name]
            if want is None:
                assert cell == "", (day, name)
            elif name in COUNT_COLUMNS:
                assert int(cell) == want
            else:
                got = float(cell)
                assert got == want or (math.isnan(got) and math.isnan(want)), (day, name)
    assert dates == sorted(hist)


def test_merge_is_idempotent(spark, small, scratch):
    path = f"{scratch}/history"
    first = jobs.history_merge(spark, small, history_path=path)
    second = jobs.history_merge(spark, small, history_path=path)
    key = lambda r: str(r.Date)
    a = sorted(map(tuple, first.collect()), key=str)
    b = sorted(map(tuple, second.collect()), key=str)
    assert a == b
    assert first.filter("Date = DATE'2024-01-08'").count() == 1
    assert first.select("Date").distinct().count() == first.count()
    assert key


def test_backfill_saves_only_requested_saves(spark, small, scratch):
    from fleetpulse.sources.requests import parse_requests
    from fleetpulse.sources.samples import read_requests

    req = parse_requests(read_requests(spark, small)).filter("valid")
    saved = {r.report_end.date() for r in req.filter("save").select("report_end").distinct().collect()}
    out = jobs.report_backfill(spark, small, history_path=f"{scratch}/h", extract_path=f"{scratch}/x")
    dates = {r.Date for r in out.collect()}
    old = {r.Date for r in jobs._clean_history(spark, small).collect()}
    assert dates == old | saved


def test_a_stream_that_saves_first_keeps_the_old_reports(spark, small, scratch):
    streamed = jobs.stream_weekly_report(spark, small, work_path=f"{scratch}/work", history_path=f"{scratch}/h").collect()
    assert [r.Date for r in sorted(streamed, key=lambda r: int(r.Date.split("/")[1]))] == ["1/8/2024", "1/15/2024", "1/22/2024", "1/29/2024"]
    batch = {tuple(r) for r in jobs.weekly_report_range(spark, small).collect()}
    close = lambda a, b: all(x == y or (isinstance(x, float) and math.isclose(x, y)) for x, y in zip(a, b, strict=True))
    assert all(any(close(r, s) for s in batch) for r in map(tuple, streamed))
    merged = jobs.history_merge(spark, small, "2024-02-05", history_path=f"{scratch}/h")
    assert merged.count() == jobs._clean_history(spark, small).count() + 5


def test_landing_a_grown_feed_gives_one_row_per_sample(spark, small, scratch):
    feed = jobs.read_samples(spark, small)
    nobody = feed.limit(3).withColumn("labels", F.slice("labels", 1, 0))  # made up: samples that name no cluster
    feed.unionByName(nobody).write.parquet(f"{scratch}/feed/samples.parquet")
    land = lambda: jobs.sample_landing(spark, f"{scratch}/feed", path=f"{scratch}/landed", quarantine_path=f"{scratch}/rejected")
    first = land().count()
    assert land().count() == first > 0 and spark.read.parquet(f"{scratch}/rejected").count() == 3
    earlier = feed.limit(50).withColumn("received", F.expr("received - interval 1 day"))
    earlier.write.mode("append").parquet(f"{scratch}/feed/samples.parquet")
    again = land()
    assert again.count() == first
    assert sorted(map(str, again.collect())) == sorted(map(str, jobs.sample_landing(spark, f"{scratch}/feed").collect()))


def test_rejects_are_kept_once(spark, small, scratch):
    for _ in range(2):
        jobs.report_run_outcomes(spark, small, f"{scratch}/requests").count()
        jobs.response_decode(spark, small, f"{scratch}/bodies", f"{scratch}/counts").count()
    requests = jobs.report_run_outcomes(spark, small).filter("outcome = 'rejected'")
    assert sorted(r.request_id for r in spark.read.parquet(f"{scratch}/requests").collect()) == sorted(r.request_id for r in requests.collect())
    counts = {r.status: r.bodies for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts["invalid"] == spark.read.parquet(f"{scratch}/bodies").count() > 0
    assert sum(counts.values()) == spark.read.parquet(f"{small}/responses.parquet").count()
