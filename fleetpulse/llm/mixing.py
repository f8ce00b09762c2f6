"""Mix sources to target weights, in fixed-length blocks of words.

The words of a source stand in one row, document after document, cut into blocks.
The output consists of shards with the same number of slots. How many slots of a
shard each source fills is drawn from a multinomial distribution. The n-th slot
of a source takes the n-th block of a pseudorandom permutation of its blocks, and
a new permutation when all are used. So a source is used evenly, however often its
target asks for it, and the same seed gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved

WORD = r"[^\x20\x09-\x0D]+"
# Documents numbered in one task while their words are put in a row.
RUN_ROWS = 50_000
MOST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: int = 3) -> list[float]:
    """Share the sum of sizes by weight; none gets over ``most`` times its size, and the others share the rest."""
    out, rest, open_ = [0.0] * len(sizes), float(sum(sizes)), sorted(range(len(sizes)), key=lambda i: most * sizes[i] / weights[i])
    weight = float(sum(weights))
    for n, i in enumerate(open_):
        if most * sizes[i] * weight > rest * weights[i]:
            for j in open_[n:]:
                out[j] = rest * weights[j] / weight
            break
        out[i] = float(most * sizes[i])
        rest, weight = rest - out[i], weight - weights[i]
    return out


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(n), chosen by key, puts each index.

    A four-round Feistel network permutes the next power of four; what lands
    outside the range goes through it again.
    """
    index, n, key = (np.asarray(x).astype(np.uint64) for x in (index, n, key))
    half = np.ceil(np.log2(np.maximum(n, 2).astype(float)) / 2 + 1e-9).astype(np.uint64)
    mask, out, left = (np.uint64(1) << half) - np.uint64(1), index.copy(), np.arange(len(index))
    while len(left):
        x, h, m = out[left], half[left], mask[left]
        a, b = x >> h, x & m
        for r in range(4):
            z = (b + key[left] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(r + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            a, b = b, a ^ (z >> np.uint64(32)) & m
        out[left] = a << h | b
        left = left[out[left] >= n[left]]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Source:
    name: str | None
    words: int
    target: float
    blocks: int
    slots: int


def plan_sources(sizes: dict[str | None, int], weights: list[float], block_words: int) -> list[Source]:
    """Sources by code point, null last, with the weights in turn."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-8", "surrogatepass")))
    planned = []
    wanted = targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))])
    for name, target in zip(names, wanted, strict=True):
        words = sizes[name]
        blocks = -(-words // block_words)
        rounds = int(target // words) if words else 0
        slots = rounds * blocks + min(blocks, round((target - rounds * words) / block_words))
        planned.append(Source(name, words, target, blocks, slots))
    return planned


def _draw(shards: DataFrame, slots: np.ndarray, shard_slots: int, seed: int) -> DataFrame:
    """(shard, source, drawn): each shard's slots by source."""
    total = int(slots.sum())

    def run(batches):
        for batch in batches:
            ids = batch.column("shard").to_pylist()
            for shard in ids:
                size = min(shard_slots, total - shard * shard_slots)
                drawn = np.random.default_rng([seed, shard]).multinomial(size, slots / total)
                some = np.flatnonzero(drawn)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(some), shard), "source": some, "drawn": drawn[some]})

    return shards.mapInArrow(run, "shard long, source long, drawn long")


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    block_words: int = 64,
    shard_slots: int = 8192,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return (documents, parts).

    documents has key, source, size (words), source_size and target of every row.
    parts lists what the mix takes: (shard, slot, round, key, first_word,
    n_words), where round counts how often the source's words had all been taken.
    Each source comes within about a block of its target, and no word is taken
    more than three times. Sources are ordered by code point, null last, and
    get the weights in turn. Texts that are null or without words have size 0 and
    no parts. Rows with the same key count one by one but share their parts'
    key. The sources, one row each, are planned on the driver; more than
    MOST_SOURCES are refused.
    """
    spark = docs.sparkSession
    sized = saved(docs.select(F.col(key).alias("key"), F.col(source).alias("name"), word_count(F.col(text)).alias("size")))
    per_source = sized.groupBy("name").agg(F.sum("size"), F.count("*")).limit(MOST_SOURCES + 1).collect()
    if len(per_source) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them first")
    sources = plan_sources({r[0]: r[1] for r in per_source}, list(weights), block_words)
    numbered = F.broadcast(  # one row a source, checked above
        spark.createDataFrame(
            [(i, s.name, s.words, s.target) for i, s in enumerate(sources)], "source long, name string, source_size long, target double"
        )
    )
    rows = sized.join(numbered, sized["name"].eqNullSafe(numbered["name"])).drop(numbered["name"])
    documents = rows.select(F.col("key").alias(key), F.col("name").alias(source), "size", "source_size", "target")

    # Put each source's words in a row: number them within runs of documents, then add what the runs before hold.
    runs = 1 + sum(r[2] for r in per_source) // RUN_ROWS
    hashed = rows.where("size > 0").select("key", "source", "size", F.xxhash64("key", "size").alias("h"))
    hashed = hashed.withColumn("run", F.pmod("h", F.lit(runs)))
    totals = hashed.groupBy("source", "run").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "run").orderBy("h", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["source", "run"])
    start = F.col("start") + F.col("offset")
    pieces = (
        placed.select("key", "source", "size", start.alias("start"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
        .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")))
        .withColumn("n_words", F.least("size", (F.col("block") + 1) * block_words - F.col("start")) - F.col("first_word"))
        .select("source", "block", "key", "first_word", "n_words")
    )
    slots = _slots(spark, sources, shard_slots, seed)
    # The planner sees only the shards, which are few, and would broadcast their many slots.
    parts = slots.hint("merge").join(pieces, ["source", "block"]).select("shard", "slot", "round", F.col("key").alias(key), "first_word", "n_words")
    return documents, parts


def _slots(spark, sources: list[Source], shard_slots: int, seed: int) -> DataFrame:
    """(shard, slot, source, round, block) for every slot of the output."""
    wanted = np.array([s.slots for s in sources], np.int64)
    blocks = np.array([s.blocks for s in sources], np.int64)
    shards = -(-int(wanted.sum()) // shard_slots)
    drawn = saved(_draw(spark.range(shards).toDF("shard"), wanted, shard_slots, seed))
    got = np.zeros(len(sources), np.int64)
    for r in drawn.groupBy("source").agg(F.sum("drawn").alias("n")).collect():
        got[r.source] = r.n
    # Draws leave some sources with slots over and as many slots missing in others; the ones fill the others in order.
    over, missing = np.maximum(got - wanted, 0), np.maximum(wanted - got, 0)
    over_before, missing_until = np.cumsum(over) - over, np.cumsum(missing)

    def run(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("shard", "source", "drawn", "first", "slot"))
            for shard, source, n, first, slot in zip(*columns, strict=True):
                turn, owner = first + np.arange(n), np.full(n, source)
                spare = turn >= wanted[source]
                rank = over_before[source] + turn[spare] - wanted[source]
                owner[spare] = np.searchsorted(missing_until, rank, "right")
                turn[spare] = got[owner[spare]] + rank - (missing_until - missing)[owner[spare]]
                size = blocks[owner]
                block = permuted(turn % size, size, (turn // size) * len(sources) + owner + seed)
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(n, shard), "slot": slot + np.arange(n), "source": owner, "round": turn // size, "block": block}
                )

    by_source = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    by_shard = Window.partitionBy("shard").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    numbered = drawn.withColumns(
        {"first": F.coalesce(F.sum("drawn").over(by_source), F.lit(0)), "slot": F.coalesce(F.sum("drawn").over(by_shard), F.lit(0))}
    )
    # A few rows a shard become all its slots, so they are dealt out before.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // 16)
    return numbered.repartition(tasks, "shard", "source").mapInArrow(run, "shard long, slot long, source long, round long, block long")


def mixed_texts(docs: DataFrame, parts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs as the mix takes them: once for each round, cut to the words taken in it.

    A text taken whole stays as it is; of others, the words taken are joined by
    single spaces. Documents that the mix doesn't take are left out. Keys must
    be unique.
    """
    taken = parts.groupBy(key, "round").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_spans"), F.sum("n_words").alias("_taken")
    )
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.array_join(
        F.flatten(F.transform("_spans", lambda s: F.slice("_words", s["first_word"].cast("int") + 1, s["n_words"].cast("int")))), " "
    )
    joined = docs.join(taken.drop("round"), key).withColumn("_words", F.when(F.col("_taken") < word_count(F.col(text)), words))
    return joined.withColumn(text, F.when(F.col("_words").isNull(), F.col(text)).otherwise(cut)).select(*docs.columns)
