"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints within a distance d are found by pigeonring filtering. A fingerprint
is cut into d+1 segments in a ring. If two differ in at most d bits, some segment
starts a chain whose first l segments differ in at most l*d/(d+1) bits together,
for every l. So that segment is equal, and the next one differs in one bit at
most, which leaves one of its halves equal. An equal segment with an equal half
is the key under which candidates meet; the longer chains prune them before the
full distance is taken. A key that too many fingerprints share is made longer: its
free bits are cut in the same way, and near ones still meet under one of the parts.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import extended, map_slices, texts
from fleetpulse.llm.components import connected_components, saved

BITS = 64
SEED = 42
# Fingerprints compared in one task, 8 MB; a key shared by more is made longer.
MOST_TOGETHER = 1 << 20


def fingerprint(text: str, shingle: int = 3) -> int:
    """The majority of every bit over the XXH64 of all shingles of ``shingle`` words, as a signed integer.

    Words are parted by ASCII white space; A-Z count as a-z. A text of fewer words
    is one shingle; one without words has the fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) < shingle:
        shingles = [b" ".join(words)] if words else []
    else:
        form = b" ".join([b"%s"] * shingle)
        shingles = map(form.__mod__, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, out: str = "fingerprint") -> DataFrame:
    """Add every text's fingerprint; null counts as empty."""
    docs = docs.drop(out)

    def make():
        return lambda batch: pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([fingerprint(t, shingle) for t in texts(batch, text)], pa.int64())],
            [*batch.schema.names, out],
        )

    return map_slices(docs, make, extended(docs, **{out: "long"}))


class Ring:
    """The segments of a fingerprint, and the masks under which candidates meet and are pruned."""

    def __init__(self, distance: int):
        self.distance = distance
        n = distance + 1
        edges = [BITS * i // n for i in range(n + 1)]
        segment = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
        self.keys: list[int] = []
        self.chains: list[list[tuple[int, int]]] = []  # for each key: a mask and the bits that may differ under it
        for i in range(n if distance else 0):
            after = (i + 1) % n
            middle = 1 << (edges[after] + edges[after + 1]) // 2
            chains, mask = [], segment[i]
            for length in range(2, n + 1):
                mask |= segment[(i + length - 1) % n]
                chains.append((mask, length * distance // n))
            for half in (segment[after] & (middle - 1), segment[after] & ~(middle - 1)):
                self.keys.append(segment[i] | half)
                self.chains.append(chains)

    def finer(self, mask: int) -> list[int]:
        """Longer masks, one of which any two near fingerprints share that are equal under the mask; itself if hardly a bit is free."""
        free = [1 << b for b in range(BITS) if not mask >> b & 1]
        n = self.distance + 1
        return [mask | sum(free[len(free) * i // n : len(free) * (i + 1) // n]) for i in range(n)] if len(free) > n else [mask]

    def links(self, key: int, prints: np.ndarray, mask: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions of pairs within the distance, among sorted fingerprints that are equal under a key or a longer mask."""
        mask = self.keys[key] if mask is None else mask
        free = [np.uint64(1 << b) for b in range(BITS) if not mask >> b & 1]
        flips = sum(comb(len(free), t) for t in range(1, self.distance + 1))
        left, right = [], []
        if len(prints) <= 8 * flips:
            for i in range(len(prints) - 1):
                near, apart = np.arange(i + 1, len(prints)), prints[i + 1 :] ^ prints[i]
                for mask, budget in self.chains[key]:
                    kept = np.bitwise_count(apart & np.uint64(mask)) <= budget
                    near, apart = near[kept], apart[kept]
                left.append(np.full(len(near), i))
                right.append(near)
        else:  # a crowded key: look up every fingerprint that is near enough, which grows only in proportion
            for t in range(1, self.distance + 1):
                for bits in combinations(free, t):
                    wanted = prints ^ np.bitwise_or.reduce(bits)
                    at = np.minimum(np.searchsorted(prints, wanted), len(prints) - 1)
                    found = np.flatnonzero(prints[at] == wanted)
                    left.append(found)
                    right.append(at[found])
        return np.concatenate([*left, np.zeros(0, np.int64)]), np.concatenate([*right, np.zeros(0, np.int64)])


def _stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every one of n nodes the smallest that the links a-b tie it to."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(prints: DataFrame, distance: int, most_together: int = MOST_TOGETHER) -> DataFrame:
    """Links (a, b) that tie all distinct fingerprints within ``distance`` bits together.

    A key's fingerprints are tied in stars, not pair by pair, so there are fewer
    links than fingerprints under each key. No task compares more than
    ``most_together`` of them, unless they differ in a few bits only.
    """
    ring, column = Ring(distance), prints.columns[0]
    prints = prints.select(F.col(column).alias("print"))
    if not ring.keys:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where(F.lit(False))

    def tie(batches):
        for batch in batches:
            a, b = [], []
            for key, mask, members in zip(*(batch.column(c) for c in ("key", "mask", "prints")), strict=True):
                own = np.sort(members.values.to_numpy(zero_copy_only=False).view(np.uint64))
                label = _stars(len(own), *ring.links(key.as_py(), own, mask.as_py() % (1 << BITS)))
                tied = np.flatnonzero(label != np.arange(len(own)))
                a.append(own[tied].view(np.int64))
                b.append(own[label[tied]].view(np.int64))
            yield pa.RecordBatch.from_pydict({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})

    def tied(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(*group).agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
        return groups.select("key", "mask", "prints").mapInArrow(tie, "a long, b long")

    group = ["key", "mask", "bits"]
    masks = [(i, k) for i, k in enumerate(ring.keys)]
    place = lambda i, k: F.struct(F.lit(i).alias("key"), F.lit(_signed(k)).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(k))).alias("bits"))
    rows = prints.select("print", F.inline(F.array(*(place(*m) for m in masks))))
    links = None
    while True:
        finer = [(i, _signed(k), _signed(f)) for i, k in masks for f in ring.finer(k)]
        crowded = saved(rows.groupBy(*group).agg(F.count("*").alias("n")).where(F.col("n") > most_together).drop("n"))
        if all(k == f for _, k, f in finer) or crowded.isEmpty():
            return tied(rows) if links is None else links.union(tied(rows))
        calm = tied(rows.join(crowded, group, "left_anti"))
        links = calm if links is None else links.union(calm)
        longer = F.broadcast(prints.sparkSession.createDataFrame(finer, "key int, mask long, finer long"))  # a few masks
        split = rows.join(crowded, group, "left_semi").join(longer, ["key", "mask"])
        rows = split.select("print", "key", F.col("finer").alias("mask"), F.col("print").bitwiseAND(F.col("finer")).alias("bits"))
        masks = [(i, f % (1 << BITS)) for i, _, f in finer]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return key, fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and a component holds all that links reach; it is named by its smallest key.
    Null, empty and blank texts share the fingerprint 0 and are linked like any
    other. Copies and repeated rows share a fingerprint, so they cost no links.
    Texts of any length are read whole. Other columns play no part.
    """
    prints = saved(with_fingerprints(docs.select(key, text), text, shingle).select(key, "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    tied = connected_components(near_links(distinct.select("fingerprint"), distance))
    named = distinct.join(tied.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = named.groupBy("component").agg(F.min("first").alias("component_key"))
    return prints.join(named.join(first, "component").select("fingerprint", "component_key"), "fingerprint").select(
        key, "fingerprint", F.col("component_key").alias("component")
    )
