"""Byte-level BPE encoding and decoding as a monoid tree reduction.

A text is halved until its parts are small, every part is encoded on its own,
and neighbours are joined up the tree. A join re-encodes a window around the
boundary, grown until the tokens outside it cannot change:

* In a text, the window grows to the next single space before a visible
  character on either side. The split pattern always starts a piece there, and
  bytes of different pieces never merge.
* Within a long piece, the window grows token by token. A token sequence is the
  encoding of its bytes exactly if every pair of neighbours encodes to itself,
  so the two pairs at the window's edges decide.

The result equals that of encoding the text in one go, while a very long run
without a split costs O(n log n) instead of O(n^2).
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.batches import extended, map_slices, texts

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000
# Spaces beside which a blank belongs to a longer run.
ODD_SPACES = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


class BytePairCodec:
    """Encodes and decodes with the given ranks.

    The pattern must start a piece at every space that stands before a visible
    character, as PATTERN does. Parts of up to leaf_chars characters are encoded
    word by word; pieces of more than leaf_bytes bytes by the tree.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf_chars: int = 512, leaf_bytes: int = 64):
        self.ranks = ranks
        self.spelled = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.edge = regex.compile(r" (?=\S)")
        self.leaf_chars, self.leaf_bytes = max(1, leaf_chars), max(1, leaf_bytes)
        self.short = tiktoken.Encoding("leaf", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words: dict[str, bytes] = {}
        self.stands = lru_cache(100_000)(lambda a, b: self.merge(self.spelled[a] + self.spelled[b]) == [a, b])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if len(text) <= self.leaf_chars:
            return self._leaf(text)
        half = len(text) // 2
        left, right = self.encode(text[:half]), self.encode(text[half:])
        start = text.rfind(" ", 0, half)
        while start > 0 and not self.edge.match(text, start):
            start = text.rfind(" ", 0, start)
        start = max(start, 0)
        end = m.start() if (m := self.edge.search(text, half)) else len(text)
        if start == 0 and end == len(text):
            return self._leaf(text)
        old_left, old_right = len(self._leaf(text[start:half])), len(self._leaf(text[half:end]))
        return left[: len(left) - old_left] + self._leaf(text[start:end]) + right[old_right:]

    def _leaf(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if "" in words or any(f" {space}" in text for space in ODD_SPACES):
            return b"".join([self._word(piece) for piece in self.split(text)])
        known = self.words
        try:
            return self._word(first) + b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._word(f" {w}")
            return self._word(first) + b"".join([known[w] for w in words])

    def _word(self, text: str) -> bytes:
        """Ids of a text that starts and ends where pieces do."""
        if len(text) * 4 <= self.leaf_bytes:
            return _pack(self.short(text))
        return b"".join([_pack(self.tokens(piece.encode())) for piece in self.split(text)])

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return self._spell(_unpack(packed))

    def _spell(self, ids: array) -> bytes:
        if len(ids) > self.leaf_chars:
            half = len(ids) // 2
            return self._spell(ids[:half]) + self._spell(ids[half:])
        return b"".join([self.spelled[i] for i in ids])

    def tokens(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        rank = self.ranks.get(piece)
        return [rank] if rank is not None else self._tree(piece)

    def _tree(self, piece: bytes) -> list[int]:
        if len(piece) <= self.leaf_bytes:
            return self.merge(piece)
        half = len(piece) // 2
        return self._join(self._tree(piece[:half]), self._tree(piece[half:]))

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        before, after = 1, 1
        while True:
            inner = left[-before:] + right[:after]
            window = self.merge(b"".join([self.spelled[i] for i in inner]))
            left_stands = before >= len(left) or self.stands(left[-before - 1], window[0])
            right_stands = after >= len(right) or self.stands(window[-1], right[after])
            if left_stands and right_stands:
                return left[: max(0, len(left) - before)] + window + right[after:]
            before, after = before * (1 if left_stands else 2), after * (1 if right_stands else 2)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the neighbours of the lowest rank, leftmost first, until none has a rank."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        known = self.ranks.get
        none = len(self.ranks) + 1
        pairs = [known(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = known(parts[i] + parts[i + 1], none)
            if i:
                pairs[i - 1] = known(parts[i - 1] + parts[i], none)
        return [self.ranks[p] for p in parts]


def _pack(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


def _unpack(packed: bytes) -> array:
    ids = array("I", packed)
    if ids.itemsize != 4 or array("H", b"\1\0")[0] != 1:
        raise RuntimeError("needs a little-endian machine with 32-bit unsigned integers")
    return ids


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks from a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


# One codec for each vocabulary and Python worker, so that later tasks find its pieces encoded.
_CODECS: dict[int, BytePairCodec] = {}


def _codec(shared) -> BytePairCodec:
    ranks = shared.value
    key = hash(frozenset(ranks.items()))
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BytePairCodec(ranks)
    return _CODECS[key]


def _with_binary(df: DataFrame, shared, source: str, out: str, method: str) -> DataFrame:
    """df with one more binary column; a column of that name is replaced."""
    df = df.drop(out)
    schema = extended(df, **{out: "binary"})

    def make():
        codec = _codec(shared)
        apply = getattr(codec, method)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = texts(batch, source) if method == "encode" else [v or b"" for v in batch.column(source).to_pylist()]
            return pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([apply(v) for v in values], pa.binary())], [*batch.schema.names, out]
            )

        return work

    return map_slices(df, make, schema)


def share_ranks(spark: SparkSession, ranks: dict[bytes, int]):
    """The vocabulary for all tasks: as large as its file, whatever the tables hold."""
    return spark.sparkContext.broadcast(ranks)


def encode(df: DataFrame, shared, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids. Repeated rows are encoded alike. Other
    columns pass through; one named ``out`` is replaced.
    """
    return _with_binary(df, shared, text, out, "encode")


def decode(df: DataFrame, shared, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give no bytes."""
    return _with_binary(df, shared, ids, out, "decode")
