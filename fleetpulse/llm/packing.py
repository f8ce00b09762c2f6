"""Pack tokenized documents into sequences of fixed length, by vector best fit.

A document is its token ids and a closing id; longer ones than a sequence are cut first.
A sequence has several capacities: tokens, documents, and attention cost (a piece costs the
square of its length). Pieces are dealt to groups at random, so that each group
holds every length. Within a group they go longest first, each into the open sequence that
has room in every capacity and would have the least left: the smallest weighted norm of what
remains. Only sizes travel; each group leaves about one sequence half empty.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.batches import extended, map_slices, texts
from fleetpulse.llm.bpe import PATTERN

GROUP = 16_384  # pieces packed together
CLOSING_ID = 0


class Vocabulary:
    """The tokens of a byte-level BPE tokenizer, read from its JSON file, and its special tokens.

    A token's id is its merge rank, as in files whose merges are listed in the order of their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"] if t["special"]}
        # Such files spell a byte that has no visible character of its own by the next one from U+0100 on.
        visible = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        words = {t: i for t, i in tokenizer["model"]["vocab"].items() if t not in self.special}
        self.ranks = {bytes(map(byte.__getitem__, t)): i for t, i in words.items()}

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids; the name of a special token in a text stands for that token."""
        codec = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

        def encode(text: str) -> np.ndarray:
            if any(name in text for name in self.special):
                return np.array(codec.encode(text, allowed_special="all"), np.uint32)
            return codec.encode_to_numpy(text, disallowed_special=())

        return encode


@lru_cache(2)
def _encoder(shared) -> Callable[[str], np.ndarray]:
    return shared.value.encoder()


def pieces(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, text: str = "text") -> DataFrame:
    """One row for every piece of a document: piece, start, length and ids beside docs' other columns.

    A null or empty text has the closing id only. A document of more than ``length`` ids
    is cut from its end, so only its first piece may be shorter. ids are little-endian
    unsigned 32-bit integers. The text is left out, and columns named like the new ones are
    replaced. Repeated rows are cut alike.
    """
    docs = docs.select(F.col(text).alias("text"), *(c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as its file, whatever the table holds

    def make():
        encode = _encoder(shared)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, numbers, starts, sizes, ids = [], [], [], [], []
            for i, value in enumerate(texts(batch, "text")):
                whole = np.append(encode(value), np.uint32(CLOSING_ID))
                size = len(whole)
                cuts = [0, *range((size - 1) % length + 1, size, length), size]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(i)
                    numbers.append(n)
                    starts.append(a)
                    sizes.append(b - a)
                    ids.append(whole[a:b].astype("<u4").tobytes())
            kept = batch.select(batch.schema.names[1:]).take(pa.array(rows, pa.int64()))
            columns = [pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "piece", "start", "length", "ids"])

        return work

    return map_slices(docs, make, extended(docs.drop("text"), piece="integer", start="long", length="long", ids="binary"))


def best_fit(lengths: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every piece; capacity is (tokens, documents, attention cost) of a bin."""
    lengths = lengths.astype(np.float64)
    need = np.column_stack([lengths, np.ones(len(lengths)), lengths**2]) / capacity
    if (need > 1).any():
        raise ValueError("a piece exceeds a sequence's capacity")
    # A capacity that cannot be met before the tokens are full says nothing about the fit; others weigh as much as is asked of them.
    weights = need.mean(axis=0) * (capacity < [np.inf, capacity[0], capacity[0] ** 2])
    room = np.ones((min(len(lengths), 1024), 3))
    numbers = np.arange(len(room))  # open bins, by their place in room
    used, opened = 0, 0
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    least = need.min(axis=0) - 1e-12
    for i in np.argsort(-lengths, kind="stable").tolist():
        left = room[:used] - need[i]
        fits = (left > -1e-12).all(axis=1)
        at = int(np.where(fits, left**2 @ weights, np.inf).argmin()) if used else 0
        if not used or not fits[at]:
            if used == len(room):  # forget bins with no room for any piece, or look at more
                some = (room >= least).all(axis=1)
                used = int(some.sum())
                room[:used], numbers[:used] = room[some], numbers[some]
                if 2 * used > len(room):
                    room, numbers = np.vstack([room, room]), np.concatenate([numbers, numbers])
            at, used = used, used + 1
            room[at], numbers[at] = 1, opened
            opened += 1
        bins[i], offsets[i] = numbers[at], round((1 - room[at, 0]) * capacity[0])
        room[at] -= need[i]
    return bins, offsets


def pack(df: DataFrame, length: int = 2048, documents: int | None = None, attention: float | None = None) -> DataFrame:
    """Add sequence_id and offset to pieces, each ``length`` tokens long at most.

    A sequence holds up to ``documents`` pieces, whose squared lengths sum to ``attention`` at
    most; by default neither binds. df has a column length of at least 1; its other
    columns travel along, so leave out what the packing does not need. Pieces fill a
    sequence without gaps from offset 0. Repeated rows are pieces of their own.
    """
    df = df.drop("sequence_id", "offset")
    capacity = np.array([length, documents or length, attention or length**2], np.float64)
    groups = 1 + df.count() // GROUP

    def fill(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table["length"].to_numpy(), capacity)
        group = table["group"][0].as_py()
        table = table.drop_columns("group")
        return table.append_column("sequence_id", pa.array(bins * groups + group)).append_column("offset", pa.array(offsets))

    by_row = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return df.withColumn("group", by_row).groupBy("group").applyInArrow(fill, extended(df, sequence_id="long", offset="long"))


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, the ids of its pieces one after the other, and where each piece starts; packed has the column ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"), F.col("parts.offset").alias("offsets"))
