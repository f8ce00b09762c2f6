"""Fleet-level views over the sample feed and the weekly measures.

Feed health (dirt per metric and day, distinct series), cluster lifetimes,
week-by-week adoption by domain and package, fast approximate report counts,
usage anomalies against a cluster's own baseline, and a trend forecast of
the report history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.labels import clean_labels, label_value
from fleetpulse.functions.timefmt import utc_day

E = "report_end_us"


def sample_quality_summary(samples: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per metric and UTC day of ts: raw rows and counts of each kind of dirt.

    repeats = rows minus distinct (metric, label set, ts, value). Computed
    as a per-sample count first (partial aggregation collapses copies), then
    summed per metric and day.
    """
    base = samples.select(
        "metric",
        clean_labels("labels").alias("labels"),
        "ts",
        "value",
        "received",
        utc_day("ts").alias("day"),
        label_value("_id").alias("_id"),
    )
    flags = base.select(
        "metric", "day", "labels", "ts", "value",
        F.isnan("value").cast("long").alias("nan"),
        (F.col("value") < 0).cast("long").alias("neg"),
        (F.unix_micros("received") - F.unix_micros("ts") > F.lit(late_after_s * 1_000_000)).cast("long").alias("late"),
        (F.col("ts") > F.col("received")).cast("long").alias("future"),
        F.col("_id").isNull().cast("long").alias("noid"),
    )
    per_sample = flags.groupBy("metric", "day", "labels", "ts", "value").agg(
        F.count("*").alias("n"),
        F.sum("nan").alias("nan"),
        F.sum("neg").alias("neg"),
        F.sum("late").alias("late"),
        F.sum("future").alias("future"),
        F.sum("noid").alias("noid"),
    )
    return per_sample.groupBy("metric", "day").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count("*")).alias("repeats"),
        F.sum("nan").alias("nan_values"),
        F.sum("neg").alias("negative_values"),
        F.sum("late").alias("late_rows"),
        F.sum("future").alias("future_rows"),
        F.sum("noid").alias("missing_id"),
    )


def cluster_lifetimes(samples: DataFrame) -> DataFrame:
    """First and last ts per cluster, with its distinct samples, series and metrics.

    Two levels: per distinct sample (which also yields its series), then per
    cluster; every count is over rows already deduplicated at the level below,
    so no distinct set of one cluster is held in one task.
    """
    base = samples.select(
        "metric", clean_labels("labels").alias("labels"), "ts", "value", label_value("_id").alias("_id")
    ).filter(F.col("_id").isNotNull())
    per_series = base.groupBy("_id", "metric", "labels").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("ts", "value").alias("samples"),
    )
    per_metric = per_series.groupBy("_id", "metric").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("samples").alias("samples"),
        F.count("*").alias("series"),
    )
    return per_metric.groupBy("_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("samples").cast("long").alias("samples"),
        F.sum("series").cast("long").alias("series"),
        F.count("*").alias("metrics"),
    )


def approx_series_cardinality(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series per metric and UTC day (HyperLogLog++).

    The sketch merges partially on every task, so the cost is one small
    buffer per (metric, day) whatever the number of series.
    """
    base = samples.select("metric", utc_day("ts").alias("day"), clean_labels("labels").alias("labels"))
    return base.groupBy("metric", "day").agg(
        F.approx_count_distinct(F.xxhash64("labels"), rsd).alias("series")
    )


def domain_cluster_counts(m1: DataFrame) -> DataFrame:
    """Clusters per external domain (null included) for each report end."""
    return m1.groupBy(E, "email_domain").agg(F.count_distinct("_id").alias("clusters"))


def package_adoption_trend(ov: DataFrame) -> DataFrame:
    """Clusters per package each week, and those on the package's greatest version."""
    per_version = ov.groupBy(E, "package", "version").agg(F.count("*").alias("n"))
    return per_version.groupBy(E, "package").agg(
        F.sum("n").alias("clusters"),
        F.coalesce(F.max_by("n", "version"), F.lit(0)).alias("latest_clusters"),
    )


def approx_customer_counts(long: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate total/olm customers and cohort cluster counts per report end.

    Same sets as the exact counts, but every distinct count is a mergeable
    HyperLogLog++ sketch, so there is no distinct-key shuffle.
    """
    from fleetpulse.plans.report import ReportSets

    rs = ReportSets(long)
    both = F.col("_id").isNotNull() & F.col("has_m2") & F.col("has_m4")
    m1 = rs.clusters.select(E, both.alias("both"), F.explode("domains").alias("email_domain"))
    customers = m1.groupBy(E).agg(
        (F.approx_count_distinct("email_domain", rsd) + F.max(F.col("email_domain").isNull().cast("int"))).alias("total_customers"),
        F.approx_count_distinct(F.when(F.col("both"), F.col("email_domain")), rsd).alias("olm_customers"),
    )
    coh = rs.clusters.groupBy(E).agg(
        F.approx_count_distinct(F.when(F.col("platform"), F.col("_id")), rsd).alias("olm_clusters"),
        F.approx_count_distinct(F.when(F.col("optional"), F.col("_id")), rsd).alias("optional_clusters"),
    )
    return customers.join(coh, E, "full")


def usage_anomalies(gauges: DataFrame, threshold: float = 3.0, least_spread: float = 0.05) -> DataFrame:
    """Cluster-hours whose CPU or memory use departs sharply from the cluster's own level.

    A cluster's usual level is its median and its spread the median absolute
    deviation over the span (both per cluster and gauge, from a per-cluster
    percentile aggregate, not a global sort). An hour is flagged when
    |value - median| > threshold * spread, where spread is 1.4826 * MAD but at
    least `least_spread` of the median, so a nearly constant cluster isn't
    flagged for small changes. Clusters of any lifetime are judged; one whose
    median and MAD are zero is flagged for every hour with any use.
    """
    g = gauges.filter(F.col("measure").isin("clusters_cpu", "clusters_ram") & F.col("value").isNotNull())
    keys = [E, "measure", "_id"]
    med = g.groupBy(*keys).agg(F.percentile("value", 0.5).alias("median"))
    dev = g.join(med, keys).withColumn("absdev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.percentile("absdev", 0.5).alias("mad"))
    scored = dev.join(mad, keys)
    scale = F.greatest(F.lit(1.4826) * F.col("mad"), F.lit(least_spread) * F.abs("median"))
    score = F.when(scale > 0, (F.col("value") - F.col("median")) / scale)
    flagged = scored.filter(
        F.when(scale > 0, F.abs(score) > F.lit(threshold)).otherwise(F.col("absdev") > 0)
    )
    return flagged.select(*keys, "hour", "value", "median", "mad", score.alias("score"))


def adoption_forecast(history: DataFrame, horizon: int = 4, figures: Sequence[str] = (
        "total_customers", "olm_customers", "unique_operators", "olm_clusters", "optional_clusters")) -> DataFrame:
    """Least-squares linear trend of each figure over the weeks of history, projected ahead.

    The fit is a handful of sums per figure (an aggregate), so it scales with
    the number of figures, not of weeks. Output: figure, week_ahead, Date of
    the forecast week, forecast, slope per week, and the weeks used.
    """
    day = F.unix_date("Date").cast("double") / F.lit(7.0)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("figure"), F.col(f).cast("double").alias("y")) for f in figures
    ]))
    pts = history.select(day.alias("w"), "Date", stack.alias("s")).select("w", "Date", "s.figure", "s.y").filter(
        F.col("y").isNotNull()
    )
    fit = pts.groupBy("figure").agg(
        F.count("*").alias("n"), F.sum("w").alias("sw"), F.sum("y").alias("sy"),
        F.sum(F.col("w") * F.col("w")).alias("sww"), F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.max("Date").alias("last_date"),
    )
    den = F.col("n") * F.col("sww") - F.col("sw") * F.col("sw")
    slope = F.when(den != 0, (F.col("n") * F.col("swy") - F.col("sw") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.select("figure", "n", "last_date", slope.alias("slope"), "sw", "sy")
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sw")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("week_ahead"))
    target = F.date_add("last_date", F.col("week_ahead") * 7)
    tw = F.unix_date(target).cast("double") / F.lit(7.0)
    return ahead.select(
        "figure", "week_ahead", target.alias("Date"),
        (F.col("intercept") + F.col("slope") * tw).alias("forecast"),
        "slope", F.col("n").alias("weeks"),
    )
