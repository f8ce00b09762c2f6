"""Customers by their domains: different spellings of one customer, and who is likely to vanish."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetpulse.config import DEFAULT, ReportConfig
from fleetpulse.functions.patterns import anchored
from fleetpulse.functions.timefmt import DAY_US
from fleetpulse.plans.report import E

WEEK_US = 7 * DAY_US


def plain_domain(domain: str | None) -> str | None:
    """The domain without outer white space, in lower case and composed Unicode form; null if nothing is left."""
    composed = unicodedata.normalize("NFC", (domain or "").strip())
    return unicodedata.normalize("NFC", composed.lower()) or None


@F.pandas_udf(StringType())
def _plain_domains(domains: pd.Series) -> pd.Series:
    return domains.map(plain_domain)


def domain_spellings(m1: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per email_domain as written: the customer it stands for, its clusters, and those of all the customer's spellings.

    Takes the hourly rows of external customers. ``internal`` marks a spelling that
    alone made an internal domain look external. Only distinct domains are put into
    plain form, which Spark has no function for.
    """
    seen = m1.select("email_domain", "_id").distinct()
    counted = seen.groupBy("email_domain").agg(F.count("_id").alias("clusters"))
    named = counted.withColumn("customer", _plain_domains("email_domain"))
    customers = named.groupBy("customer").agg(F.count("*").alias("spellings"))
    spelled = named.select(F.col("email_domain").alias("spelling"), "customer")
    by_customer = seen.join(spelled, F.col("email_domain").eqNullSafe(F.col("spelling"))).select("customer", "_id").distinct()
    totals = by_customer.groupBy("customer").agg(F.count("_id").alias("customer_clusters"))
    per_customer = customers.alias("c").join(totals.alias("t"), F.col("c.customer").eqNullSafe(F.col("t.customer")))
    per_customer = per_customer.select(F.col("c.customer").alias("name"), "spellings", "customer_clusters")
    return named.join(per_customer, F.col("customer").eqNullSafe(F.col("name"))).select(
        "email_domain", "customer", "spellings", "clusters", "customer_clusters",
        F.coalesce(F.col("customer").rlike(anchored(cfg.internal_domains)), F.lit(False)).alias("internal"),
    )


def churn_risk(m1: DataFrame, first_us: int, last_us: int) -> DataFrame:
    """Per report end but the first and customer: the chance that it is no customer a week later, and whether that was so.

    A naive Bayes estimate from all earlier weeks. It counts how often customers
    vanished that had as many clusters (in powers of two), and that were last seen
    as many days before the report end. Weeks still to come play no part.
    """
    customers = m1.filter("email_domain IS NOT NULL").groupBy(E, "email_domain", "_id").agg(F.min("hour").alias("last"))
    customers = customers.groupBy(E, "email_domain").agg(F.count("*").alias("clusters"), F.min("last").alias("last"))
    stayed = customers.select((F.col(E) - WEEK_US).alias(E), "email_domain", F.lit(True).alias("stayed"))
    gone = F.when(F.col(E) < last_us, F.col("stayed").isNull())
    traits = {"clusters": F.floor(F.log2("clusters")), "last": F.floor(F.col("last") / 24)}
    judged = customers.join(stayed, [E, "email_domain"], "left").select(
        E, "email_domain", gone.alias("gone"), *[bin.cast("int").alias(name) for name, bin in traits.items()]
    )
    later = F.explode(F.sequence(F.col(E) + WEEK_US, F.lit(last_us), F.lit(WEEK_US)))
    known = judged.filter(F.col("gone").isNotNull()).groupBy(E, *traits).agg(F.count_if("gone").alias("went"), F.count_if(~F.col("gone")).alias("kept"))
    known = known.withColumn(E, later)

    def learnt(by: list[str], prefix: str) -> DataFrame:
        return known.groupBy(E, *by).agg(F.sum("went").alias(f"{prefix}_went"), F.sum("kept").alias(f"{prefix}_kept"))

    out = judged.filter(F.col(E) > first_us).join(learnt([], "all"), E, "left")
    went, kept = F.col("all_went") + 1, F.col("all_kept") + 1

    def likelihood(trait: str, outcome: str, total: Column) -> Column:
        """Share of customers of an outcome with the trait; an unseen trait speaks for neither outcome."""
        return (F.coalesce(f"{trait}_{outcome}", F.lit(0)) + total / (went + kept)) / total

    odds = went / kept
    for trait in traits:
        out = out.join(learnt([trait], trait), [E, trait], "left")
        odds = odds * likelihood(trait, "went", went) / likelihood(trait, "kept", kept)
    return out.select(E, "email_domain", (odds / (1 + odds)).alias("risk"), "gone")
