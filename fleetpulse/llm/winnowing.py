"""Document fingerprints by winnowing, in Spark's own functions only.

A text is cut into tokens; every run of K_TOKENS neighbours gets a rolling hash, and of each
window of WINDOW hashes the smallest is kept with its position, of equal ones the
rightmost. Two texts that share WINDOW + K_TOKENS - 1 tokens in a row therefore
share a kept hash, and a kept hash needs K_TOKENS shared tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K_TOKENS = 5
WINDOW = 8  # a power of two
# A word of digits and Latin letters, in parts if it is very long, or any other visible character.
TOKEN = r"[0-9A-Za-z\u00aa-\u024f]{1,24}+|\S"
# A kept hash and its position share a long; no text has more tokens than fit.
_POSITION_BITS = 28
_POSITIONS = (1 << _POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body applied to a value that is computed once, though body names it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _joined(left: Column, right: Column, left_width: int, right_width: int) -> Column:
    """Rolling hashes of runs of left_width + right_width tokens, from those of both parts at every position."""

    def join(a: Column, b: Column) -> Column:
        turned = F.shiftleft(a, right_width).bitwiseOR(F.shiftrightunsigned(a, 64 - right_width))
        return turned.bitwiseXOR(F.coalesce(b, F.lit(0).cast("long")))

    return F.zip_with(left, F.slice(right, left_width + 1, F.size(right)), join)


def _run_hashes(tokens: Column) -> Column:
    """Rolling hash of every run of K_TOKENS tokens with its position in the low bits; one hash for a shorter text.

    The hash is a cyclic polynomial: a step along the text turns it by a bit, then
    takes out the token left behind and puts in the next one. As all positions are wanted at once,
    runs are built from shorter ones, which gives the same values.
    """

    def runs(hashed: Column) -> Column:
        width, out = 1, hashed
        while 2 * width <= K_TOKENS:
            out = _let(out, lambda m: _joined(m, m, width, width))
            width *= 2
        for w in range(width, K_TOKENS):
            out = _joined(out, hashed, w, 1)
        whole = F.slice(out, 1, F.greatest(F.lit(1), F.size(hashed) - K_TOKENS + 1))
        # The low bits fall with the position, so the rightmost of equal hashes is the smallest.
        return F.transform(whole, lambda h, i: h.bitwiseAND(~_POSITIONS).bitwiseOR(_POSITIONS - i.cast("long")))

    return _let(F.transform(tokens, lambda t: F.xxhash64(t)), runs)


def _smallest_by_window(hashes: Column) -> Column:
    """Minimum of every window, by doubling its width; a text with fewer hashes is one window."""
    step, out = 1, hashes
    while step < WINDOW:
        out = _let(out, lambda m: F.zip_with(m, F.slice(m, step + 1, F.size(m)), lambda a, b: F.least(a, b)))
        step *= 2
    return _let(out, lambda m: F.slice(m, 1, F.greatest(F.lit(1), F.size(m) - WINDOW + 1)))


def winnow(text: Column) -> Column:
    """Kept hashes with their positions, packed as longs, by position; none for a null text or one without tokens."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))
    return _let(
        tokens,
        lambda t: F.when(F.size(t) > 0, F.array_distinct(_smallest_by_window(_run_hashes(t)))).otherwise(F.array().cast("array<long>")),
    )


def kept_hashes(kept: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(kept, lambda k: F.shiftright(k, _POSITION_BITS)))


def kept_positions(kept: Column) -> Column:
    """The number of the first token of each kept hash, from 0."""
    return F.transform(kept, lambda k: _POSITIONS - k.bitwiseAND(_POSITIONS))


def as_text(kept: Column) -> Column:
    """hash@position for every kept hash, comma-joined."""
    one = lambda k: F.concat(
        F.substring(F.hex(k), 1, (64 - _POSITION_BITS) // 4), F.lit("@"), (_POSITIONS - k.bitwiseAND(_POSITIONS)).cast("string")
    )
    return F.array_join(F.transform(kept, lambda k: one(k)), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, 1.0).otherwise(shared / F.greatest(every, F.lit(1)))


def followed(df: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, Callable[[str], Column]]:
    """Lay rows out so that each can read the next by key, and the last row the first.

    Rows are dealt to ranges of keys; the first row of each range also stands at
    the end of the range before, with ``is_copy`` set. The function returned
    gives a column's value in the next row; drop the copies afterwards. Repeated
    keys follow one another by ``columns``; null keys come before all others.
    """
    spark = df.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.percentile_approx(key, F.array(*(F.lit(i / ranges) for i in range(1, ranges))), 10_000)
    low, inner = df.agg(F.min(key), cuts).first()
    starts = sorted({low, *(inner or [])} - {None})
    bounds = F.array(*map(F.lit, starts)).cast("array<long>")
    own = F.greatest(F.lit(1), F.size(F.filter(bounds, lambda b: b <= F.col(key))))
    first = F.coalesce(F.array_contains(bounds, F.col(key)), F.lit(False))
    before = F.when(own == 1, max(1, len(starts))).otherwise(own - 1)
    place = lambda at, copy: F.struct(at.cast("int").alias("range"), F.lit(copy).alias("is_copy"))
    places = F.when(first, F.array(place(own, False), place(before, True))).otherwise(F.array(place(own, False)))
    laid = df.select("*", F.explode(places).alias("place")).select(*df.columns, "place.range", "place.is_copy")
    by_key = Window.partitionBy("range").orderBy("is_copy", F.col(key).asc_nulls_first(), *columns)
    return laid, lambda name: F.lead(name).over(by_key)
