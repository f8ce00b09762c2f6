"""Ranked lexical search with a length-stratified index.

A document's score depends on its words' frequencies (tf) and on its length, and the
length counts only through a small whole number m, the normaliser. So all documents
with the same m form a stratum, in which a term's impact is a function of tf alone:

1. Each text is cut into terms once. What it holds of the searched terms is written
   with its number of terms, and the corpus counts are taken from that.
2. The counted documents are dealt to tasks by m, a common m to several tasks. A task
   lays out postings by term, stratum and tf, and works out each impact once per
   stratum and tf.
3. For every item, the largest tf in each stratum bounds the scores there. Strata are
   visited from the highest bound on, until no bound reaches the k-th best score. A
   task's best documents so far hold for all that it reads later.
4. The best of all tasks are merged.

The items are a given set of searches; blocks of bounded size are sent to all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.batches import map_slices
from fleetpulse.session import materialize

ITEM_BYTES = 32 << 20  # text of the items searched for together
SHARD_POSTINGS = 2_000_000  # postings that a task lays out at a time

# Digits, Latin letters in lower case and all bytes of other characters stand; the rest parts terms.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Maximal runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class Searches:
    """Some items with their terms, numbered."""

    def __init__(self, items: list[tuple]):
        self.ids = [i for i, _ in items]
        counted = [Counter(terms(text)) for _, text in items]
        self.vocabulary = {t: n for n, t in enumerate(dict.fromkeys(t for c in counted for t in c))}
        self.terms = [np.array([self.vocabulary[t] for t in c], np.int64) for c in counted]
        self.repeats = [np.array(list(c.values()), np.int64) for c in counted]


def _counted(docs: DataFrame, shared) -> DataFrame:
    """Every text with a term: its number of terms, and how often it holds each searched one."""
    kind = docs.schema["key"].dataType.simpleString()

    def make():
        number = shared.value.vocabulary

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, sizes, found, counts = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                held = terms(text)
                if held:
                    tf = Counter(held)
                    known = [t for t in tf if t in number]
                    rows.append(i)
                    sizes.append(len(held))
                    found.append([number[t] for t in known])
                    counts.append([tf[t] for t in known])
            lists = [pa.array(c, pa.list_(pa.int32())) for c in (found, counts)]
            keys = batch.column("key").take(pa.array(rows, pa.int64()))
            return pa.RecordBatch.from_arrays([keys, pa.array(sizes, pa.int64()), *lists], ["key", "n_terms", "terms", "tf"])

        return work

    return map_slices(docs, make, f"key {kind}, n_terms long, terms array<int>, tf array<int>")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """Postings of some documents by term, stratum and tf. Documents are numbered by key."""

    def __init__(self, m: np.ndarray, sizes: np.ndarray, terms_: np.ndarray, tf: np.ndarray):
        self.strata, stratum = np.unique(m, return_inverse=True)
        self.in_stratum = np.bincount(stratum)
        self.n_docs = len(m)
        doc = np.repeat(np.arange(self.n_docs), sizes)
        order = np.lexsort((doc, tf, stratum[doc], terms_))
        self.docs, terms_, tf, at = doc[order], terms_[order], tf[order], stratum[doc[order]]
        new = np.ones(len(tf), bool)
        new[1:] = (terms_[1:] != terms_[:-1]) | (at[1:] != at[:-1])
        self.lists = np.flatnonzero(new)  # where the postings of a term in a stratum start
        self.ends = np.append(self.lists[1:], len(tf))
        self.list_term, self.list_stratum = terms_[self.lists], at[self.lists]
        # One impact for each tf of a stratum.
        width = int(tf.max(initial=0)) + 1
        kinds, which = np.unique(at * width + tf, return_inverse=True)
        tf_of, m_of = kinds % width, self.strata[kinds // width]
        self.impacts = (1_000_000_000 * tf_of // (1000 * tf_of + 12 * m_of))[which]
        self.largest = self.impacts[self.ends - 1]  # impacts grow with tf

    def best(self, terms_: np.ndarray, weights: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """(score, document) of the k best with a score above 0 and of at least ``floor``."""
        first, last = np.searchsorted(self.list_term, terms_), np.searchsorted(self.list_term, terms_, "right")
        lists, weight = _ranges(first, last), np.repeat(weights, last - first)
        stratum = self.list_stratum[lists]
        bounds = np.zeros(len(self.strata), np.int64)
        np.add.at(bounds, stratum, weight * self.largest[lists])
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        scores = np.zeros(self.n_docs, np.int64)
        found: list[tuple[int, int]] = []
        done, wanted = 0, 4 * k
        while done < len(order) and bounds[order[done]] >= floor:
            # The next strata by their bounds, with twice as many documents each time.
            upto = done + 1 + int(np.searchsorted(np.cumsum(self.in_stratum[order[done:]]), wanted))
            visited = np.zeros(len(self.strata), bool)
            visited[order[done:upto][bounds[order[done:upto]] >= floor]] = True
            on = visited[stratum]
            starts, ends = self.lists[lists[on]], self.ends[lists[on]]
            postings = _ranges(starts, ends)
            docs = self.docs[postings]
            np.add.at(scores, docs, np.repeat(weight[on], ends - starts) * self.impacts[postings])
            docs = np.unique(docs)
            docs = docs[scores[docs] >= max(floor, 1)]
            docs = docs[np.lexsort((docs, -scores[docs]))[:k]]
            found = sorted(found + [(int(scores[d]), int(d)) for d in docs], key=lambda f: (-f[0], f[1]))[:k]
            if len(found) == k:
                floor = max(floor, found[-1][0])
            done, wanted = upto, 2 * wanted
        return found


def _searched(counted: DataFrame, shared, weights: np.ndarray, k: int) -> DataFrame:
    """The k best documents of each task for every item; counted has key, m, terms and tf."""
    kind = counted.schema["key"].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                size += len(held[-1].column("tf").flatten())
                if size > SHARD_POSTINGS:
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        searches = shared.value
        best: list[list[tuple]] = [[] for _ in searches.ids]
        by_rank = lambda f: (-f[0], f[1] is not None, f[1])
        for table in shards(batches):
            table = table.take(pc.sort_indices(table, [("key", "ascending")], null_placement="at_start")).combine_chunks()
            keys, lists = table["key"].to_pylist(), table["terms"].combine_chunks()
            flat = [table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "tf")]
            shard = Shard(table["m"].to_numpy(), np.diff(lists.offsets.to_numpy()), *flat)
            for i, (t, repeats) in enumerate(zip(searches.terms, searches.repeats, strict=True)):
                floor = best[i][-1][0] if len(best[i]) == k else 0
                found = [(score, keys[d]) for score, d in shard.best(t, weights[t] * repeats, k, floor)]
                best[i] = sorted(best[i] + found, key=by_rank)[:k]
        if any(best):
            item, score, keys = zip(*((i, *f) for i, found in enumerate(best) for f in found), strict=True)
            columns = [pa.array(item, pa.int32()), pa.array(score, pa.int64()), pa.array(keys, table.schema.field("key").type)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "score", "key"])

    return counted.mapInArrow(run, f"item int, score long, key {kind}")


def _search(docs: DataFrame, searches: Searches, k: int) -> DataFrame | None:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(searches)
    counted = materialize(_counted(docs, shared), "counted-terms")
    n, total = counted.agg(F.count("*"), F.sum("n_terms")).first()
    if not n:
        return None
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(searches.vocabulary))], np.int64)
    m = F.expr(f"75 + (25 * n_terms * {n}L) div {total}L")
    dealt = counted.select("key", m.alias("m"), "terms", "tf").repartitionByRange("m", F.xxhash64("key", "terms"))
    return _searched(dealt, shared, weights, k).withColumn("part", F.spark_partition_id() % 64)


def search(docs: DataFrame, items: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", k: int = 20) -> DataFrame:
    """Return item, rank, key and score: the k best documents for each item, best first, ties to the smaller key.

    Only documents that share a term with the item are returned, so an item without
    terms, or a null one, has no rows; a document without terms is never returned and
    does not count in the corpus figures. Repeated rows of docs are documents of their
    own, and a null key comes before all others. Repeated rows of an item are one item;
    rows that share an item's id but not its text are one item with all their terms.
    Texts may be of any length. Other columns play no part.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = items.schema[item].dataType
    items = items.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.length("text") > 0).distinct()
    items = items.groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    out = spark.createDataFrame([], f"`{item}` {kind.simpleString()}, rank int, `{key}` {docs.schema['key'].dataType.simpleString()}, score long")
    for block in range(blocks):
        searches = Searches([tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).sort("item").collect()])
        found = _search(docs, searches, k) if searches.vocabulary else None
        if found is None:
            continue
        order = (F.desc("score"), F.asc_nulls_first("key"))
        for group in (["item", "part"], ["item"]):  # first the best of some tasks each, then of all
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
        ids = spark.createDataFrame(list(enumerate(searches.ids)), f"item int, id {kind.simpleString()}")
        found = found.join(F.broadcast(ids), "item")
        out = out.union(found.select(F.col("id").alias(item), "rank", F.col("key").alias(key), "score"))
    return out
