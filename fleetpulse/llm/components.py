"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """df computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    larger_only keeps the neighbours above the node; otherwise only the node and
    those below it take part. Both leave the components as they are.
    """
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
    tied = around.join(smallest, "a")
    if larger_only:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return tied.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates between tying larger and smaller neighbours to the smallest node
    near them until all links are stars; a chain of n nodes takes about log n
    rounds. Nodes are integers; links to itself or null are left out.
    """
    links = saved(links.where(F.col("a") != F.col("b")).select(F.col("a").cast("long"), F.col("b").cast("long")).distinct())
    before = None
    while True:
        links = saved(_toward_smallest(_toward_smallest(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
