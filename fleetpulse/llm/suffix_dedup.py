"""Remove long strings that occur more than once, by merging sorted suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Sorting all suffixes would move each text some hundred times. So suffixes are
sampled so that no repeat is missed: of the hashed runs of GRAM bytes within every
``length`` bytes, the smallest (of equal ones the rightmost) is an anchor. Equal
strings have their anchors at the same place, so repeats are found among suffixes
that start at anchors:

1. Neighbouring strings with the same anchor form a stretch. Stretches with equal
   bytes are repeated as a whole and need no further look.
2. Stretches that share an anchor's bytes with a different one may be repeated in
   part. Each task sorts one suffix of each kind, from the anchor on, and sends it
   front-coded: the length of the prefix shared with the one before, and the rest.
3. An anchor with more different stretches than one task should merge is split first:
   by where strings start before it, and by the bytes that all strings starting
   there have in common.
4. Loser trees merge these runs. They know how much of a suffix equals the last one
   put out, so known prefixes are never compared again. From the common prefixes to
   the right of the anchors, and those to the left, follow exactly the strings that
   occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import map_slices
from fleetpulse.session import materialize

GRAM = 64  # bytes hashed at each place; a power of two
PIECE = 1 << 22  # starts looked at together in a very long text
RUN_BYTES = 8 << 20  # suffixes that a task sorts together
MERGED_BYTES = 32 << 20  # suffixes merged in one task, about
_PLACE = np.uint64((1 << 24) - 1)


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, anchor, hash) of every stretch: strings starting at first..last have that anchor in common."""
    found: list[tuple[np.ndarray, ...]] = []
    for base in range(0, len(raw) - length + 1, PIECE):
        h = np.frombuffer(raw, np.uint8, min(PIECE + length - 1, len(raw) - base), base).astype(np.uint64) + np.uint64(1)
        step, factor = 1, 0x9E3779B97F4A7C15
        while step < GRAM:
            h = h[:-step] * np.uint64(factor) + h[step:]
            step, factor = 2 * step, factor * factor % 2**64
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        least = h & ~_PLACE | (_PLACE - np.arange(len(h), dtype=np.uint64))
        step, window = 1, length - GRAM + 1
        while 2 * step <= window:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        if step < window:
            least = np.minimum(least[: step - window], least[window - step :])
        at = (_PLACE - (least & _PLACE)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        last = np.concatenate([first[1:] - 1, [len(at) - 1]])
        found.append((first + base, last + base, at[first] + base, h[at[first]].view(np.int64)))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(4))


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """One row for every stretch, with the hash of its anchor and the digest of its bytes."""
    names = ["first", "last", "anchor", "gram", "low", "high"]

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, parts, digests = [], [], []
            for i, raw in enumerate(batch.column("raw").to_pylist()):
                first, last, at, gram = anchors(raw, length)
                rows.append(np.full(len(first), i))
                parts.append((first, last, at, gram))
                digests += [xxhash.xxh3_128_digest(raw[a : b + length]) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            row = np.concatenate([*rows, np.zeros(0, np.int64)])
            columns = [np.concatenate([*(p[i] for p in parts), np.zeros(0, np.int64)]) for i in range(4)]
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ids = batch.select(["key", "print"]).take(pa.array(row))
            return pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, columns), *map(pa.array, halves.T)], ["key", "print", *names])

        return work

    key = docs.schema["key"].dataType.simpleString()
    return map_slices(docs, make, f"key {key}, print long, " + ", ".join(f"{n} long" for n in names))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes are equal."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    step = 16
    while a[known : known + step] == b[known : known + step]:
        known += step
        step *= 2
    while step > 1:
        step //= 2
        if a[known : known + step] == b[known : known + step]:
            known += step
    return known


def front_coded(sorted_suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each suffix, the length of the prefix it shares with the one before, and the rest."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(sorted_suffixes, sorted_suffixes[1:]))][: len(sorted_suffixes)]
    return shared, [s[n:] for s, n in zip(sorted_suffixes, shared, strict=True)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs by a loser tree.

    Yields the run, the place in it, the length of the prefix shared with the
    suffix put out before, and the suffix.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place = [-1] * size
    current: list[bytes | None] = [b""] * size
    shared = [0] * size  # with the suffix last put out, or with the winner that beat this one

    def advance(r: int) -> None:
        place[r] += 1
        if r < len(runs) and place[r] < len(runs[r][0]):
            shared[r] = runs[r][0][place[r]]
            current[r] = current[r][: shared[r]] + runs[r][1][place[r]]
        else:
            current[r] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser). Both prefixes are known against the same suffix, which comes before both."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x, y, shared[a])
        winner, loser = (a, b) if (x[n : n + 1], a) <= (y[n : n + 1], b) else (b, a)
        shared[loser] = n
        return winner, loser

    losers = [0] * size
    for r in range(size):
        advance(r)
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while current[winner] is not None:
        yield winner, place[winner], shared[winner], current[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_offsets(right: np.ndarray, lefts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Which strings around an anchor occur twice, for suffixes that share the anchor's bytes.

    right has the common prefix of each suffix with the one before; lefts the bytes
    before each anchor, backwards. The string that starts o bytes before an
    anchor occurs again if another suffix shares o bytes to the left and the
    rest to the right. Returns ranges of o, ends included, for each suffix.
    """
    order = sorted(range(len(lefts)), key=lefts.__getitem__)
    left = np.array([0, *(common_prefix(lefts[a], lefts[b]) for a, b in zip(order, order[1:]))])
    # Which suffixes go together changes only where o passes one of the common lengths.
    turns = np.unique(np.concatenate([length - right[1:], left[1:] + 1, [0]]))
    turns = turns[(turns >= 0) & (turns <= min(length, int(left.max())))]
    out: list[list[tuple[int, int]]] = [[] for _ in lefts]
    by_left = np.empty(len(lefts), np.int64)
    for o, after in zip(turns.tolist(), [*turns[1:].tolist(), int(left.max()) + 1], strict=True):
        by_right = np.cumsum(right < length - o)
        by_left[order] = np.cumsum(left < o) if o else 0
        _, which, count = np.unique(by_right * len(lefts) + by_left, return_inverse=True, return_counts=True)
        for i in np.flatnonzero(count[which] > 1).tolist():
            if out[i] and out[i][-1][1] == o - 1:
                out[i][-1] = (out[i][-1][0], after - 1)
            else:
                out[i].append((o, after - 1))
    return out


_RUN = "part long, shared array<int>, rest array<binary>, before array<binary>, anchor array<long>, print array<long>"


def _sorted_runs(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """docs has key, print, raw and the open stretches of each text; one row for each part's sorted run."""
    key = docs.schema["key"].dataType.simpleString()

    def runs(held: dict[int, list[tuple]]) -> pa.RecordBatch:
        columns: dict[str, list] = {n: [] for n in ("part", "shared", "rest", "before", "anchor", "print", "key")}
        for part, members in held.items():
            members.sort(key=lambda m: m[0])
            shared, rest = front_coded([m[0] for m in members])
            for name, value in zip(columns, (part, shared, rest, *([m[i] for m in members] for i in range(1, 5))), strict=True):
                columns[name].append(value)
        kinds = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 2]
        arrays = [pa.array(c, k) for c, k in zip(columns.values(), kinds)] + [pa.array(columns["key"])]
        return pa.RecordBatch.from_arrays(arrays, list(columns))

    def run(batches):
        held: dict[int, list[tuple]] = {}
        size = 0
        for batch in batches:
            for k, mark, raw, stretches in zip(*(batch.column(c).to_pylist() for c in ("key", "print", "raw", "open")), strict=True):
                for s in stretches:
                    suffix, before = raw[s["anchor"] : s["last"] + length], raw[s["first"] : s["anchor"]][::-1]
                    held.setdefault(s["gram"] % parts, []).append((suffix, before, s["anchor"], mark, k))
                    size += len(suffix) + len(before)
                if size > RUN_BYTES:
                    yield runs(held)
                    held, size = {}, 0
        if held:
            yield runs(held)

    return docs.mapInArrow(run, f"{_RUN}, key array<{key}>")


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """(key, print, first, last): strings that occur again, of all suffixes in the runs."""
    key = runs.schema["key"].dataType.elementType.simpleString()

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        spans: list[tuple] = []
        members: list[tuple] = []
        right: list[int] = []

        def close() -> None:
            if len(members) == 2:  # by far the most
                n = common_prefix(members[0][1], members[1][1])
                ranges = [[(length - right[1], n)] if length - right[1] <= n else []] * 2
            elif len(members) > 2:
                ranges = repeated_offsets(np.array(right), [m[1] for m in members], length)
            else:
                return
            for (r, _, i), found in zip(members, ranges, strict=True):
                at = r["anchor"][i]
                spans.extend((r["key"][i], r["print"][i], at - b, at - max(a, 0)) for a, b in found)

        for run, i, shared, _ in merge_runs([(r["shared"], r["rest"]) for r in rows]):
            if shared < GRAM:
                close()
                members, right = [], []
            members.append((rows[run], rows[run]["before"][i], i))
            right.append(shared if right else 0)
        close()
        columns = list(zip(*spans, strict=True)) or [[]] * 4
        kinds = [table.schema.field("key").type.value_type, *[pa.int64()] * 3]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["key", "print", "first", "last"])

    return runs.groupBy("part").applyInArrow(merge, f"key {key}, print long, first long, last long")


_STRETCH = ["key", "print", "first", "last", "anchor", "gram"]


def _same_text(docs: DataFrame, other: DataFrame) -> DataFrame:
    """docs joined with other by key and print; a null key is a key like any other."""
    same = docs["key"].eqNullSafe(other["key"]) & (docs["print"] == other["print"])
    return docs.join(other, same).drop(other["key"], other["print"])


def _split_crowded(docs: DataFrame, stretches: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame | None]:
    """(stretches, repeated): no anchor is left with more than ``most`` stretches.

    Strings that start lo to hi bytes before an anchor all hold the bytes from lo
    before it to length - hi after it. So a crowded anchor's strings are halved by
    their start, and each half is parted by these bytes, until few enough are
    left together. On the way, what is equal in all its bytes is repeated as a
    whole, and one of it goes on. With lo = hi these bytes are the string itself,
    so it ends after about log2(length) rounds.
    """
    crowded = materialize(stretches.groupBy("gram").count().where(F.col("count") > most).select("gram"), "crowded-anchors")
    if crowded.isEmpty():
        return stretches, None
    few, repeated = stretches.join(crowded, "gram", "left_anti").select(*_STRETCH), None
    around = F.substring("raw", (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + length).cast("int"))
    left = _same_text(docs, stretches.join(crowded, "gram")).select(
        *_STRETCH, F.lit(0).alias("lo"), F.lit(length - GRAM).alias("hi"), around.alias("around")
    )
    while not left.isEmpty():
        middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
        halves = F.array(F.struct("lo", middle.alias("hi")), F.struct((middle + 1).alias("lo"), "hi"))
        part = (
            left.withColumn("half", F.explode(halves))
            .withColumns({"lo": F.col("half.lo"), "hi": F.col("half.hi"), "from": F.col("first")})
            .withColumns({"first": F.greatest("first", F.col("anchor") - F.col("hi")), "last": F.least("last", F.col("anchor") - F.col("lo"))})
            .where("first <= last")
            .withColumn("around", F.expr(f"substring(around, int(first - from + 1), int(last - first + {length}))"))
            .withColumn("gram", F.expr(f"xxhash64(gram, lo, substring(around, int(anchor - lo - first + 1), {length} - hi + lo))"))
            .select(*_STRETCH, "lo", "hi", "around", F.md5("around").alias("kind"))
        )
        part = materialize(part, "halved-anchors")
        one = F.struct(*(c for c in part.columns if c not in ("gram", "kind")))
        kinds = materialize(part.groupBy("gram", "kind").agg(F.count("*").alias("n"), F.min(one).alias("one")), "halved-kinds")
        equal = part.join(kinds.where("n > 1").select("gram", "kind"), ["gram", "kind"]).select("key", "print", "first", "last")
        repeated = equal if repeated is None else repeated.union(equal)
        sizes = materialize(kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1"), "halved-sizes")
        kinds = kinds.join(sizes, "gram").select("gram", "kinds", "one.*")
        on = (F.col("kinds") > most) & (F.col("lo") < F.col("hi"))
        few, left = few.union(kinds.where(~on).select(*_STRETCH)), kinds.where(on)
    return few, repeated


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Return key, n_bytes, removed and kept of every row.

    Texts are taken as UTF-8 bytes; null counts as empty. removed lists the
    maximal removed runs as (start, end), ends exclusive; kept holds the other
    bytes in order, which may cut a character in two. Strings are judged on the
    texts as given, so every copy goes, the first as well, and repeated rows
    count as copies. Texts shorter than ``length`` stay whole. ``length`` must be
    at least 2 * GRAM. Other columns play no part.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    docs = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("print"), raw.alias("raw"))
    spark = docs.sparkSession
    stretches = materialize(_stretches(docs, length), "stretches")
    # What a very common anchor is joined with is written first: Spark splits a skewed join only where no aggregate is part of it.
    again = materialize(stretches.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-anchors")
    stretches = materialize(stretches.join(again, "gram"), "shared-anchors")

    # Stretches equal in all bytes are repeated as a whole. One of each kind stands for them against other kinds.
    kinds = stretches.groupBy("gram", "low", "high").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "print", "first", "last", "anchor", "gram")).alias("one")
    )
    whole = stretches.join(kinds.where("n > 1").select("low", "high"), ["low", "high"]).select("key", "print", "first", "last")
    mixed = materialize(kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram"), "mixed-anchors")
    open_ = materialize(kinds.join(mixed, "gram").select("one.*"), "open-stretches")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), open_.count() * 2 * length // MERGED_BYTES)
    open_, equal = _split_crowded(docs, open_, length, MERGED_BYTES // (2 * length))
    whole = whole if equal is None else whole.union(equal)
    by_text = open_.groupBy("key", "print").agg(F.collect_list(F.struct("first", "last", "anchor", "gram")).alias("open"))
    partly = _merged(_sorted_runs(_same_text(docs, by_text), length, parts), length)

    found = whole.union(partly).groupBy("key", "print").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("found"))
    same = docs["key"].eqNullSafe(found["key"]) & docs["print"].eqNullSafe(found["print"])
    judged = docs.join(found, same, "left").select(docs["key"], "raw", "found")
    kind = docs.schema["key"].dataType.simpleString()

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            removed, kept = [], []
            for data, spans in zip(batch.column("raw").to_pylist(), batch.column("found").to_pylist(), strict=True):
                gone: list[list[int]] = []
                for s in spans or []:
                    if gone and s["first"] <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], s["last"] + length)
                    else:
                        gone.append([s["first"], s["last"] + length])
                edges = [0, *(e for g in gone for e in g), len(data)]
                kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
                removed.append([{"start": a, "end": b} for a, b in gone])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            sizes = pa.array([len(d) for d in batch.column("raw").to_pylist()], pa.int64())
            return pa.RecordBatch.from_arrays(
                [batch.column("key"), sizes, pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                [key, "n_bytes", "removed", "kept"],
            )

        return work

    return map_slices(judged, make, f"`{key}` {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
