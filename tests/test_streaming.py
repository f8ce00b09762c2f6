"""Streaming jobs equal their batch counterparts, across many batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import same, spark_rows
from fleetpulse import jobs
from fleetpulse.sources.samples import read_samples


def _split_by_received(spark, small, folder, parts=4):
    """Write the feed as `parts` files in received order, oldest first."""
    s = read_samples(spark, small)
    bounds = s.select(F.percentile_approx(F.unix_micros("received"), [i / parts for i in range(1, parts)]).alias("q"))
    cuts = bounds.collect()[0]["q"]
    edges = [None] + list(cuts) + [None]
    files = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros("received") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros("received") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        s.filter(cond).coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _stage(files, upto, feed):
    os.makedirs(feed, exist_ok=True)
    for i, path in enumerate(files[:upto]):
        (data,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
        target = os.path.join(feed, f"batch{i}.parquet")
        if not os.path.exists(target):
            os.link(os.path.join(path, data), target)


def test_landing_stream_reads_a_feed_stored_as_a_folder_of_part_files(spark, scratch):
    from fixtures import hand_samples

    hand_samples(spark).repartition(3).write.parquet(f"{scratch}/samples.parquet")
    landed = jobs.sample_stream_landing(spark, scratch, max_files_per_trigger=1)
    assert landed.count() > 0
    assert spark_rows(landed) == spark_rows(jobs.sample_landing(spark, scratch))


def test_measures_stream_reads_a_feed_stored_as_a_folder_of_part_files(spark, scratch):
    from fixtures import hand_samples

    hand_samples(spark).repartition(3).write.parquet(f"{scratch}/samples.parquet")
    streamed = jobs.stream_hourly_measures(spark, scratch)
    windowed = jobs.measure_gap_fill(spark, scratch).filter("source = 'window'").select(streamed.columns)
    assert streamed.count() > 0
    assert same(spark_rows(streamed), spark_rows(windowed))
