"""Merkle proofs against a plain tree built in Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from fleetpulse.llm import manifest


def sha(text):
    return sha256(text.encode()).hexdigest()


def tree(hashes):
    """(root, siblings of each leaf as (before, after) from the leaf up)."""
    paths, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 8, len(hashes))) for i in range(0, len(hashes), 8)]
        for run in runs:
            for i in run:
                around = "".join(hashes[run[0] : i]), "".join(hashes[i + 1 : run[-1] + 1])
                for leaf in under[i]:
                    paths[leaf].append(around)
        hashes, under = [sha("".join(hashes[r[0] : r[-1] + 1])) for r in runs], [sum((under[i] for i in r), []) for r in runs]
    return hashes[0], paths


def expected(rows):
    """{(group, id, leaf): (subroot, root, path)}; rows are (id, group, leaf)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2]))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [tree([r[2] for r in g]) for g in groups]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted(
        (str(r), subroot, root, path + up)
        for g, (subroot, paths), up in zip(groups, trees, above, strict=True)
        for r, path in zip(g, paths, strict=True)
    )


def test_equals_a_plain_tree(spark, monkeypatch):
    rows = [(i, "en", sha(str(i % 50))) for i in range(700)] + [(i, f"g{i % 9}", sha(str(i))) for i in range(90)]
    rows += [(5, None, sha("a")), (None, None, sha("b")), (1, "lone", sha("c")), (2, "", sha("d")), (3, "é", sha("e")), (3, "é", sha("e"))]
    df = spark.createDataFrame(rows, "place long, tree string, leaf string").withColumn("root", F.lit("clash"))
    for span in (manifest.SPAN, 64):
        monkeypatch.setattr(manifest, "SPAN", span)
        found = manifest.manifest(df, "tree", ["place"]).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
        assert sorted((str((r.place, r.tree, r.leaf)), r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == expected(rows)
        assert all(r.folded == r.root for r in found)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, None, "x")], "id long, lang string, leaf string")
    (row,) = manifest.manifest(one, "lang", ["id"]).collect()
    assert (row.subroot, row.root, row.path) == ("x", "x", [])
    assert manifest.manifest(one.limit(0), "lang", ["id"]).count() == 0


def test_leaf(spark):
    (row,) = spark.sql("select 12 a, 'é' b, cast(null as string) c, '' d").select(manifest.leaf(*map(F.col, "abcd")).alias("h")).collect()
    assert row.h == sha("2:122:é-0:")
