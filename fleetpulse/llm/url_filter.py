"""Judge URLs by a list of hosts and paths: a blocked Bloom filter, then an exact join.

A listed entry fits its host with all subdomains where the URL's path starts with
the entry's. So a URL has a few candidate entries, one for each shape (number of
host labels, length of the path) that the list holds. The Bloom filter of all
entries goes to every task and drops nearly all candidates that aren't listed. A
hash join with the list itself removes what the filter let through by chance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block is a run of words of 32 bits; a key sets one bit in each word of its block.
WORDS = 8
_MULTIPLIERS = [pow(0x9E3779B1, i + 1, 2**31) for i in range(WORDS)]
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BlockedBloomFilter:
    """Bits of all listed keys, by the 64-bit hash of a key. It may hold a key by chance, and never misses one."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def build(cls, keys: DataFrame, hashed: str, bits_per_key: int = 16, most_bytes: int = 4 << 20) -> BlockedBloomFilter:
        """From a column of hashes. A list too long for ``most_bytes`` makes a fuller filter; the join stays exact."""
        wanted = max(1, math.ceil(keys.count() * bits_per_key / (32 * WORDS)))
        blocks = min(wanted, most_bytes // (4 * WORDS))
        h = F.col(hashed)
        low = h.bitwiseAND(0xFFFFFFFF)
        bit = [F.shiftrightunsigned((low * m).bitwiseAND(0xFFFFFFFF), 27) for m in _MULTIPLIERS]
        block = F.shiftrightunsigned(h, 32) % blocks
        slots = F.array(*(F.struct((block * WORDS + i).alias("word"), b.alias("bit")) for i, b in enumerate(bit)))
        set_bits = F.bit_or(F.expr("shiftleft(1L, cast(slot.bit AS int))"))
        rows = keys.select(F.explode(slots).alias("slot")).groupBy("slot.word").agg(set_bits.alias("bits")).toPandas()
        words = np.zeros(blocks * WORDS, np.uint32)
        words[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
        return cls(words)

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        h = hashes.astype(np.int64).view(np.uint64)
        first = (h >> np.uint64(32)) % np.uint64(len(self.words) // WORDS) * np.uint64(WORDS)
        low, found = h & np.uint64(0xFFFFFFFF), np.ones(len(h), bool)
        for i, m in enumerate(_MULTIPLIERS):
            bit = ((low * np.uint64(m)) & np.uint64(0xFFFFFFFF)) >> np.uint64(27)
            found &= (self.words[first + np.uint64(i)] >> bit.astype(np.uint32) & np.uint32(1)).astype(bool)
        return found


def judge(urls: DataFrame, entries: DataFrame, keys: list[str], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Return the ``keys`` columns, host, path, rule and verdict of every row.

    entries has host, path and verdict; a URL takes the verdict of the longest
    entry that fits (of equally long ones, that with the longer host; of an
    entry listed twice, the smaller verdict) and names it in ``rule``. Without
    one, rule is null and the verdict is ``otherwise``. A null URL, or one
    without "://", has an empty host and path. Repeated rows stay repeated; an
    empty list allows everything. Columns other than keys and url play no part.
    """
    listed = (
        entries.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.min("verdict").alias("listed_verdict"))
        .withColumn("entry", F.concat("host", "path"))
    )
    shape = (F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"))
    # Bounded by the lengths that hosts and paths can have.
    shapes = sorted(map(tuple, listed.select(*shape).distinct().collect()), key=lambda s: (-s[1], -s[0]))
    bloom = urls.sparkSession.sparkContext.broadcast(BlockedBloomFilter.build(listed.select(F.xxhash64("entry").alias("h")), "h"))

    @F.pandas_udf("array<boolean>")
    def might_hold(hashes: pd.Series) -> pd.Series:
        found = bloom.value.might_hold(np.concatenate([*hashes, np.zeros(0, np.int64)]))
        return pd.Series(np.split(found, np.cumsum([len(h) for h in hashes])[:-1])) if len(hashes) else pd.Series([], dtype=object)

    parsed = urls.select(*keys, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    candidates = [
        F.when(
            (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars),
            F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)),
        )
        for labels, chars in shapes
    ]
    none = F.array().cast("array<string>")
    parsed = parsed.withColumn("candidates", F.array_compact(F.array(*candidates)) if candidates else none)
    held = might_hold(F.transform("candidates", lambda c: F.xxhash64(c)))
    hits = F.filter(F.arrays_zip(F.col("candidates").alias("entry"), held.alias("held")), lambda c: c["held"])
    # Equal rows go through the join together, so that they can be told apart again by their number.
    rows = parsed.withColumn("hits", F.transform(hits, lambda c: c["entry"])).groupBy(*keys, "host", "path", "hits").agg(F.count("*").alias("copies"))
    fits = F.struct(F.length("entry"), F.length("listed_host"), "entry", "listed_verdict")
    # URLs without a hit get entries of their own, which no list can hold, so that they spread over all tasks.
    nothing = F.array(F.concat(F.lit("?"), F.xxhash64(*keys, "host", "path").cast("string")))
    judged = (
        rows.withColumn("entry", F.explode(F.when(F.size("hits") > 0, F.col("hits")).otherwise(nothing)))
        .join(listed.select("entry", F.col("host").alias("listed_host"), "listed_verdict"), "entry", "left")
        .groupBy(*keys, "host", "path", "copies")
        .agg(F.max(F.when(F.col("listed_host").isNotNull(), fits)).alias("best"))
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *keys, "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.listed_verdict", F.lit(otherwise)).alias("verdict")
    )
