"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Both halves of a vector are quantised on their own, so CENTROIDS a half make
CENTROIDS^2 lists. A query walks the pairs of centroids from the nearest on, by the
sum of both halves' inner products, with a heap that holds only the edge of what
it has seen, until the lists hold a given share of all rows. The rows of those lists
are ranked by their true inner product.

Rows and queries are dealt to blocks by a hash, and every query block meets every
row block. So a crowded list, or one vector repeated in many rows, is spread over all
tasks. Only the centroids and the lengths of the lists go to the driver.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import map_slices

CENTROIDS = 32
ROW_BLOCK = 16_384
QUERY_BLOCK = 2_048
SCORED_AT_ONCE = 128  # queries
LEAST_ROWS = 1_000


def quantiser(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids (fewer for fewer points), from points spread evenly over the sample."""
    centroids = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_centroid(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        count = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(count > 0, sums / np.maximum(count, 1), centroids)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def walk(first: np.ndarray, second: np.ndarray, held: np.ndarray, wanted: float) -> list[int]:
    """Lists from the largest sum first[i] + second[j] on, until they hold ``wanted`` rows; list i, j has the number i * len(second) + j."""
    by_first, by_second = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    a, b, width = first[by_first].tolist(), second[by_second].tolist(), len(second)
    heap, seen, rows = [(-a[0] - b[0], 0, 0)], [], 0.0
    while heap and rows < wanted:
        _, i, j = heapq.heappop(heap)
        seen.append(by_first[i] * width + by_second[j])
        rows += held[seen[-1]]
        if j + 1 < width:
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return seen


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, largest first and of equal ones the smaller id; -inf takes no part."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        some = np.arange(len(scores))
    some = some[np.isfinite(scores[some])]
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def search(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    share: float = 0.6,
    sample: int = 20_000,
) -> DataFrame:
    """Return (query_id, rank, key, score): up to k rows with the largest inner product for each query.

    Rows with the query's own key are no candidates. Equal scores go to the smaller key. Scores are inner
    products in double precision. Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part on either side. The centroids are learnt from about ``sample``
    rows picked by a hash of the key; every row is indexed. Each query sees at least the given share of all
    rows, or LEAST_ROWS. A crowded list counts as no more than four average ones there, so that copies of
    one vector don't end the walk. Other columns play no part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = rows.where(F.col(key).isNotNull() & finite).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    queries = queries.where(F.col(key).isNotNull() & finite).select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    dimensions, total = lengths or (2, 0)
    rows, queries = (df.where(F.size("v") == dimensions) for df in (rows, queries))
    half = max(1, dimensions // 2)

    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample / max(1, total)))).toPandas()
    points = np.stack(picked.sort_values("id")["v"]) if len(picked) else np.ones((1, dimensions))
    halves = quantiser(points[:, :half], CENTROIDS), quantiser(points[:, half:], CENTROIDS)
    lists = len(halves[0]) * len(halves[1])

    def place():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            v = _matrix(batch.column("v"))
            if not len(v):
                return pa.RecordBatch.from_arrays([*batch.columns, pa.array([], pa.int32())], ["id", "v", "list"])
            at = nearest_centroid(v[:, :half], halves[0]) * len(halves[1]) + nearest_centroid(v[:, half:], halves[1])
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], ["id", "v", "list"])

        return work

    placed = map_slices(rows, place, "id long, v array<double>, list int", rows=8192)
    held = np.zeros(lists)
    for r in placed.groupBy("list").count().collect():
        held[r["list"]] = r["count"]
    held = np.minimum(held, 4 * max(1.0, total / lists))
    wanted = min(max(share * total, LEAST_ROWS), held.sum())

    def plan():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            seen = []
            for v in _matrix(batch.column("v")) if batch.num_rows else []:
                flags = np.zeros(lists, bool)
                flags[walk(halves[0] @ v[:half], halves[1] @ v[half:], held, wanted)] = True
                seen.append(np.packbits(flags).tobytes())
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(seen, pa.binary())], ["id", "v", "seen"])

        return work

    planned = map_slices(queries, plan, "id long, v array<double>, seen binary")
    row_blocks, query_blocks = 1 + total // ROW_BLOCK, 1 + queries.count() // QUERY_BLOCK
    # Every block of queries meets every block of rows.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = placed.withColumn("rows", own(row_blocks)).withColumn("queries", every(query_blocks))
    right = planned.withColumn("queries", own(query_blocks)).withColumn("rows", every(row_blocks))

    def rank(table: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "found": []}
        if table.num_rows and asked.num_rows:
            table = table.sort_by("list")
            vectors, ids, at = _matrix(table["v"]), table["id"].to_numpy(), table["list"].to_numpy()
            edges = np.searchsorted(at // len(halves[1]), np.arange(len(halves[0]) + 1))
            for start in range(0, asked.num_rows, SCORED_AT_ONCE):
                part = asked.slice(start, SCORED_AT_ONCE)
                wanted_by = np.stack([np.unpackbits(np.frombuffer(s, np.uint8), count=lists) for s in part["seen"].to_pylist()]).astype(bool)
                query, own_ids = _matrix(part["v"]), part["id"].to_numpy()
                scores = np.full((len(query), len(ids)), -np.inf)
                for a, b in zip(edges, edges[1:]):
                    use = wanted_by[:, at[a:b]]
                    some = np.flatnonzero(use.any(axis=1))
                    if len(some):
                        # einsum adds up in the same order for every pair, so equal vectors score equally.
                        own_scores = np.einsum("qd,rd->qr", query[some], vectors[a:b])
                        scores[some, a:b] = np.where(use[some], own_scores, -np.inf)
                scores[own_ids[:, None] == ids] = -np.inf
                for q, line in zip(own_ids.tolist(), scores, strict=True):
                    top = best(line, ids, k)
                    out["query_id"].append(q)
                    out["found"].append([{"far": -s, "id": i} for s, i in zip(line[top].tolist(), ids[top].tolist(), strict=True)])
        found = pa.list_(pa.struct([("far", pa.float64()), ("id", pa.int64())]))
        return pa.table([pa.array(out["query_id"], pa.int64()), pa.array(out["found"], found)], ["query_id", "found"])

    met = (
        left.groupBy("rows", "queries")
        .cogroup(right.groupBy("rows", "queries"))
        .applyInArrow(rank, "query_id long, found array<struct<far:double,id:long>>")
    )
    merged = met.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return merged.select("query_id", F.posexplode("found").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("one.id").alias(key), (-F.col("one.far")).alias("score")
    )
