"""Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Rows are leaves, numbered within their group. Every ``FAN`` consecutive nodes are
hashed into their parent until one is left, the group's subroot; the subroots of all
groups are joined in the same way into the root. On each level, lag and lead columns
of fixed offsets, masked by a node's slot in its run and by the length of the run, hold
its siblings, and the first child of each run hashes the parent.

Windows never span a group: they cover blocks of SPAN numbered nodes, so a group may hold
any share of the rows. Going down again, each level is joined with its parents,
which hand on the siblings found above them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import materialize

FAN = 8
SPAN = FAN**4  # nodes in one window


def digest(*parts: Column) -> Column:
    """Lowercase hex sha256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _numbered(nodes: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Write nodes with their number in their tree (``place``, from 0) and the size of the tree (``n``).

    Nodes are dealt to ranges of (tree, order), so a large tree lies in many of them; the
    sizes of its parts then tell where each part starts.
    """
    nodes = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    nodes = materialize(nodes.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("id")), "sorted-nodes")
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    parts = nodes.groupBy("tree", "part").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return nodes.join(parts, ["tree", "part"]).withColumn("place", F.col("id") + F.col("shift")).drop("part", "id", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the hashes before and after each node in its run, joined."""
    slot = F.col("place") % FAN
    run = F.least(F.lit(FAN), F.col("n") - F.col("place") + slot)
    near = Window.partitionBy("tree", F.floor(F.col("place") / SPAN)).orderBy("place")
    before = [F.when(slot >= i, F.lag("hash", i).over(near)) for i in range(FAN - 1, 0, -1)]
    after = [F.when(slot + i < run, F.lead("hash", i).over(near)) for i in range(1, FAN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """(levels, tops) of all trees, from the leaves up.

    A level holds the nodes that have a parent, with their siblings; the tops beside it are
    the last nodes of trees that end there.
    """
    levels, tops = [], []
    while True:
        tops.append(nodes.where("n = 1"))
        nodes = nodes.where("n > 1")
        if nodes.isEmpty():
            return levels, tops
        levels.append(materialize(_with_siblings(nodes), "tree-level"))
        nodes = levels[-1].where(F.col("place") % FAN == 0).select(
            "tree",
            F.floor(F.col("place") / FAN).alias("place"),
            F.ceil(F.col("n") / FAN).alias("n"),
            digest(F.col("hash"), F.col("after")).alias("hash"),
        )


def _descend(levels: list[DataFrame], tops: list[DataFrame], start: Callable[[DataFrame], DataFrame], given: list[str]) -> DataFrame:
    """The leaves with the columns ``given``, which start adds to tops, and each level's siblings put before ``path``."""
    found = start(tops[-1])
    for level, top in zip(reversed(levels), reversed(tops[:-1]), strict=True):
        above = found.select("tree", F.col("place").alias("under"), *given)
        path = F.concat(F.array(F.struct("before", "after")), "path")
        below = level.withColumn("under", F.floor(F.col("place") / FAN)).join(above, ["tree", "under"])
        found = below.withColumn("path", path).drop("under", "before", "after").unionByName(start(top))
    return found


def fold(leaf_hash: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and its path."""
    return F.aggregate(path, leaf_hash, lambda h, s: digest(s["before"], h, s["after"]))


def siblings(path: Column) -> Column:
    """All sibling hashes of a path, from the leaf's level up, joined."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def manifest(df: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and path to every row, whose hash is in the column ``leaf``.

    Within a group rows ascend by ``order``, nulls first; rows equal in it follow one
    another by hash, so repeated rows have places of their own. Groups ascend by
    their text, the null group first. ``path`` lists the siblings before and after on each
    level from the leaf to the root: ``fold`` recomputes the root from it. An empty table has
    no root and gives no rows. Columns named like the new ones are replaced; the others
    pass through, so leave long texts out.
    """
    df = df.drop("subroot", "root", "path")
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = materialize(df.select(name.alias("tree"), F.col(leaf).alias("hash"), F.struct("*").alias("row")), "leaves")
    levels, tops = _climb(_numbered(leaves, [*(F.asc_nulls_first(f"row.{c}") for c in order), F.asc("hash")]))

    nothing = F.array().cast("array<struct<before:string,after:string>>")
    subroots = reduce(DataFrame.unionByName, [top.select("tree", "hash") for top in tops])
    groups = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash"), [F.asc("of")])
    joined = _descend(*_climb(groups), lambda top: top.withColumns({"root": F.col("hash"), "path": nothing}), ["root", "path"])
    joined = materialize(joined.select(F.col("of").alias("tree"), "root", "path"), "group-paths")
    found = _descend(levels, tops, lambda top: top.withColumn("subroot", F.col("hash")).join(joined, "tree"), ["subroot", "root", "path"])
    return found.select("row.*", "subroot", "root", "path")
