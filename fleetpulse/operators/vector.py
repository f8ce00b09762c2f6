"""Operations between series at each grid step.

These are the building blocks of label-matching analyses: drop series that
have a partner in another metric (unless), add a cluster's single partner
series (group_left), average a metric across the fleet, select series by a
full-match label pattern, and keep the top k series per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.labels import label_value, labels_text
from fleetpulse.functions.patterns import full_match, label_equals
from fleetpulse.functions.timefmt import MICROS, utc_micros
from fleetpulse.operators.grid import grid_us


def _grid(samples: DataFrame, metrics, start, end, step: int, lookback: int) -> DataFrame:
    return grid_us(samples, utc_micros(start), utc_micros(end), step, lookback, metrics)


def _without(labels, drop: Sequence[str]):
    return F.filter(labels, lambda x: ~x["name"].isin(list(drop))) if drop else labels


def series_unless(samples: DataFrame, left_metric: str, right_metric: str, start, end,
                  on: Sequence[str] | None = None, step: int = 300, lookback: int = 300) -> DataFrame:
    """Left series at each step with no right series matching them at that step.

    Matching compares the whole label set when `on` is None, else the values
    of the labels in `on` (an absent label equals an absent one). Metric
    names and values take no part. Columns: t, metric, labels, value.
    """
    g = _grid(samples, [left_metric, right_metric], start, end, step, lookback)
    left = g.filter(F.col("metric") == left_metric)
    right = g.filter(F.col("metric") == right_metric)
    if on is None:
        lk, rk = [F.col("labels")], [F.col("labels")]
        left = left.withColumn("_k0", F.col("labels"))
        right = right.select("t_us", F.col("labels").alias("_r0")).distinct()
        cond = (left["t_us"] == right["t_us"]) & (F.col("_k0") == F.col("_r0"))
        out = left.join(right, cond, "left_anti")
    else:
        keys = list(on)
        left = left.select("*", *[label_value(k).alias(f"_k{i}") for i, k in enumerate(keys)])
        right = right.select(F.col("t_us").alias("_rt"), *[label_value(k).alias(f"_r{i}") for i, k in enumerate(keys)]).distinct()
        cond = F.col("t_us") == F.col("_rt")
        for i in range(len(keys)):
            cond = cond & F.col(f"_k{i}").eqNullSafe(F.col(f"_r{i}"))
        out = left.join(right, cond, "left_anti")
    return out.select(F.timestamp_micros("t_us").alias("t"), "metric", "labels", "value")


def group_left_match(samples: DataFrame, left_metric: str, right_metric: str, start, end,
                     carry: Sequence[str] = (), step: int = 300, lookback: int = 300,
                     on: str = "_id", right_top1: bool = False) -> DataFrame:
    """Each left series plus its cluster's single right series at every step.

    Output labels are the left labels with the `carry` labels taken from the
    right series (removed when the right series lacks them); unmatched left
    series drop out. A cluster with two right series at one step is an
    error, raised while the job runs. With right_top1 the right side is
    first reduced to its highest-valued series per cluster and step (NaN
    lowest, ties to the smaller label text), the usual way to make the
    match unique.
    """
    from pyspark.sql import Window

    g = _grid(samples, [left_metric, right_metric], start, end, step, lookback)
    left = g.filter(F.col("metric") == left_metric).withColumn("_key", label_value(on))
    right = g.filter(F.col("metric") == right_metric).withColumn("_key", label_value(on))
    if right_top1:
        w = Window.partitionBy("t_us", "_key").orderBy(
            F.isnan("value").asc(), F.col("value").desc(), labels_text("labels").asc()
        )
        right = right.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    carried = F.filter(F.col("labels"), lambda x: x["name"].isin(list(carry))) if carry else F.array().cast(
        "array<struct<name:string,value:string>>"
    )
    r = right.groupBy("t_us", "_key").agg(
        F.count("*").alias("_n"),
        F.first("value").alias("_rv"),
        F.first(carried).alias("_carry"),
    )
    # In a filter, the check runs whichever columns are read, for a plain count as well.
    several = F.concat(F.lit("many-to-one match found several right series for "), F.coalesce(F.col("_key"), F.lit("<absent>")))
    r = r.filter(F.when(F.col("_n") == 1, F.lit(True)).otherwise(F.raise_error(several).cast("boolean")))
    j = left.join(r, (left["t_us"] == r["t_us"]) & left["_key"].eqNullSafe(r["_key"]), "inner")
    labels = F.sort_array(F.concat(_without(left["labels"], list(carry)), F.col("_carry")))
    return j.select(F.timestamp_micros(left["t_us"]).alias("t"), labels.alias("labels"),
                    (left["value"] + F.col("_rv")).alias("value"))


def fleet_mean_per_step(samples: DataFrame, metric: str, start, end, step: int = 300,
                        lookback: int = 300) -> DataFrame:
    """Mean of all series of one metric at each step, and how many there were."""
    g = _grid(samples, [metric], start, end, step, lookback)
    return g.groupBy("t_us").agg(F.avg("value").alias("value"), F.count("*").alias("series")).select(
        F.timestamp_micros("t_us").alias("t"), "value", "series"
    )


def label_match_filter(samples: DataFrame, metric: str, label: str, pattern: str, start, end,
                       negate: bool = False) -> DataFrame:
    """Raw sample rows of a metric whose label fully matches (or not) a pattern.

    An absent label is matched as the empty string. Rows are returned as
    stored, repeats included, for ts in (start, end].
    """
    from fleetpulse.sources.samples import scan_metric

    df = scan_metric(samples, metric, start, end)
    m = full_match(label_value(label), pattern)
    return df.filter(~m if negate else m).select("metric", "labels", "ts", "value", "received")


def topk_series(samples: DataFrame, metric: str, name_pattern: str, start, end, k: int = 1,
                step: int = 300, lookback: int = 300) -> DataFrame:
    """At each step and per cluster, the k highest-valued series of a metric.

    Only series whose name label fully matches name_pattern take part. NaN
    ranks below every number; equal values go to the smaller label text.
    Spark plans the row_number filter as a per-group limit, so each (step,
    cluster) group keeps k rows before anything else is done.
    """
    from pyspark.sql import Window

    g = _grid(samples, [metric], start, end, step, lookback)
    g = g.filter(full_match(label_value("name"), name_pattern)).withColumn("_id", label_value("_id"))
    w = Window.partitionBy("t_us", "_id").orderBy(
        F.isnan("value").asc(), F.col("value").desc(), labels_text("labels").asc()
    )
    ranked = g.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    return ranked.select(F.timestamp_micros("t_us").alias("t"), "_id", "labels", "value")


LABEL_TESTS = {
    "=": label_equals,
    "!=": lambda value, text: ~label_equals(value, text),
    "=~": full_match,
    "!~": lambda value, text: ~full_match(value, text),
}


def series_window_read(samples: DataFrame, metric: str, t, tests: Sequence[tuple[str, str, str]] = (), window: int = 3600,
                       step: int = 300, offset: int = 0, lookback: int = 300) -> DataFrame:
    """Mean of each series over the steps in (t - offset - window, t - offset], with the number of steps.

    tests are (label, op, text) and must all hold: = and != compare the text
    literally, =~ and !~ match it as a pattern of the whole value. An absent
    label is empty. Samples are tested before they are shuffled.
    """
    for label, op, text in tests:
        samples = samples.filter(LABEL_TESTS[op](label_value(label), text))
    end = utc_micros(t) - offset * MICROS
    grid = grid_us(samples, end - window * MICROS, end, step, lookback, [metric])
    return grid.groupBy("labels").agg(F.count("*").alias("steps"), F.avg("value").alias("mean"))
