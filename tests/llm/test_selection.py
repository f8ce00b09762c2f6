"""URL filter, mixing, neighbours and the pipeline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fleetpulse.llm import mixing, neighbours, queries, url_filter


def test_urls(spark):
    entries = spark.createDataFrame(queries.URL_ENTRIES, "host string, path string, verdict string")
    cases = {
        "http://Blog.Example.NET/en/1?x": ("example.net/en/", "allow"),
        "http://example.net/EN/": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "https://a.b.example.com/de/": ("example.com/de/", "block"),
        "https://notexample.com/de/": (None, "allow"),
        "https://x.org/fr/#a/b": ("org/fr/", "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    urls = spark.createDataFrame([(i, u) for i, u in enumerate([*cases, *cases])], "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(urls, entries, ["page_id"]).collect()}
    assert got == dict(enumerate([*cases.values(), *cases.values()]))
    assert url_filter.judge(urls.unionAll(urls), entries.limit(0), ["page_id"]).where("verdict = 'allow'").count() == 32


def test_bloom_filter_misses_nothing(spark):
    keys = spark.range(5000).select(F.xxhash64("id").alias("h"))
    bloom = url_filter.BlockedBloomFilter.build(keys, "h")
    listed = keys.toPandas()["h"].to_numpy()
    others = spark.range(10_000, 30_000).select(F.xxhash64("id").alias("h")).toPandas()["h"].to_numpy()
    assert bloom.might_hold(listed).all() and bloom.might_hold(others).mean() < 0.01
    tight = url_filter.BlockedBloomFilter.build(keys, "h", most_bytes=64)
    assert tight.might_hold(listed).all()


def test_targets_share_the_excess():
    assert mixing.targets([10, 100, 100], [3, 1, 1]) == [30.0, 90.0, 90.0]
    assert mixing.targets([0, 5], [1, 2]) == [0.0, 5.0] and mixing.targets([], []) == []


def test_permutations():
    for n in (1, 2, 5, 16, 1000):
        assert sorted(mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 7))) == list(range(n))


def test_mix_comes_near_its_targets(spark, data_root):
    mixed = queries.mixed_documents(spark, f"{data_root}/sf0.01")
    assert mixed.where("taken > 3 * size").count() == 0
    by_target = mixed.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), (F.sum("size") / F.first("source_size")).alias("n"))
    assert all(abs(r.taken - r.n * r.target) <= 0.03 * r.n * r.target for r in by_target.collect())
    assert mixed.exceptAll(queries.mixed_documents(spark, f"{data_root}/sf0.01")).count() == 0


def test_mix_of_odd_rows(spark, docs):
    documents, parts = mixing.mix(docs, block_words=4)
    assert documents.count() == 9 and parts.where(F.col("doc_id").isin(3, 4, 5)).count() == 0
    documents, parts = mixing.mix(docs.limit(0))
    assert documents.count() == parts.count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 8))
    x[500:1500] = x[0]  # one vector in a third of all rows
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [1.0, None, *[0.0] * 6]), (5080, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(rows, rows.where("vec_id % 20 = 0"), k=5).toPandas()
    assert found["query_id"].nunique() == 150 and len(found) == 750
    hits = 0
    for q, g in found.groupby("query_id"):
        scores = np.einsum("d,rd->r", x[q], x)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -scores))[:5]) & set(g["vec_id"]))
        assert np.allclose(g.sort_values("rank")["score"], scores[g.sort_values("rank")["vec_id"]])
    assert hits >= 0.9 * 750
    few = rows.where("vec_id < 3")
    assert neighbours.search(few, few).count() == 6 and neighbours.search(few.limit(0), few.limit(0)).count() == 0


def test_pipeline(spark, docs, data_root):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == corpus_pipeline.COLUMNS
        assert 0 < kept.count() and stage(spark, docs.limit(0), "").count() == 0
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").where("n_tokens > 0").count() > 150
