"""Plan shape: no Python in the hot path, no Cartesian products, size independent of the span."""

from __future__ import annotations

import pytest

from fleetpulse import jobs
from fleetpulse.config import DEFAULT, GAUGES
from fleetpulse.functions.timefmt import utc_micros
from fleetpulse.plans import measures as MS
from fleetpulse.plans import report as R
from fleetpulse.sources.samples import read_samples

BAD = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(df) -> int:
    return len([l for l in _plan(df).splitlines() if l.strip()])


@pytest.mark.parametrize("name", ["weekly_report", "subscriptions_by_domain", "installs_by_domain",
                                  "platform_mean_cpu_capacity", "topk_series", "series_unless",
                                  "sample_landing", "response_measures"])
def test_no_python_or_cartesian(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not [b for b in BAD if b in plan]


def test_measure_plan_reads_four_columns_with_pushed_filters(spark, small):
    long = MS.hourly_measures_long(read_samples(spark, small), [utc_micros("2024-01-08")])
    plan = _plan(long)
    assert "ReadSchema: struct<metric:string,labels:array<struct<name:string,value:string>>,ts:timestamp,value:double>" in plan
    assert "PushedFilters: [IsNotNull(ts), In(metric" in plan or "In(metric," in plan


def test_plan_size_does_not_grow_with_hours(spark, small):
    s = read_samples(spark, small)
    end = [utc_micros("2024-01-08")]
    short = MS.hourly_measures_long(s, end, DEFAULT.with_(hours=4))
    week = MS.hourly_measures_long(s, end, DEFAULT)
    assert _nodes(short) == _nodes(week)
    rs_short, rs_week = R.ReportSets(short), R.ReportSets(week)
    assert _nodes(R.cohort_means(rs_short)) == _nodes(R.cohort_means(rs_week))


def test_counts_and_versions_read_no_gauges(spark, small):
    long = MS.hourly_measures_long(read_samples(spark, small), [utc_micros("2024-01-08")], metrics=MS.PRESENCE_METRICS)
    scan = next(line for line in _plan(long).splitlines() if "PushedFilters" in line)
    assert "csv_succeeded" in scan and "cpu" not in scan.split("PushedFilters")[1]
    written = {r.measure for r in jobs._long(spark, small, "2024-01-08", DEFAULT).select("measure").distinct().collect()}
    assert "email_clusters" in written and not written & set(GAUGES)


def test_new_rollup_is_read_without_another_shuffle(spark, scratch):
    from fixtures import hand_samples

    hand_samples(spark).write.parquet(f"{scratch}/samples.parquet")
    assert "Exchange" not in _plan(jobs.sample_rollup(spark, scratch))


def test_grid_tasks_are_not_merged_by_their_compressed_size(spark):
    from pyspark.sql import functions as F

    from fleetpulse.operators.grid import latest_by_ts

    readings = spark.range(2000).select(F.col("id").alias("series"), F.lit(1).alias("ts_us"), F.lit(1.0).alias("value"))
    used = latest_by_ts(readings, ["series"]).select(F.spark_partition_id()).distinct().count()
    assert used > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_grid_tasks_stay_small_with_few_shuffle_partitions(spark):
    from pyspark.sql import functions as F

    from fleetpulse.operators.grid import UNSORTED_SHUFFLE, latest_by_ts

    readings = spark.range(20000).select(F.col("id").alias("series"), F.lit(1).alias("ts_us"), F.lit(1.0).alias("value"))
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) < UNSORTED_SHUFFLE
    sizes = latest_by_ts(readings, ["series"]).groupBy(F.spark_partition_id()).count()
    assert sizes.count() == UNSORTED_SHUFFLE
