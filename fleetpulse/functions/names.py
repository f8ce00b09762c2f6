"""Component names and versions.

Installed components are named `<package>.<version>`; the split is at the
first dot only, and a name without a dot has no version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def package_name(name: Column | str) -> Column:
    """Text before the first dot; the whole name when it has no dot."""
    c = F.col(name) if isinstance(name, str) else name
    return F.substring_index(c, ".", 1)


def split_version(name: Column | str) -> Column:
    """Text after the first dot; null when the name has no dot."""
    c = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(c, r"\.", 2), 1)


def numeric_version_key(version: Column | str) -> Column:
    """Sort key ordering versions by their digit runs read as integers.

    Each maximal digit run becomes (digits without leading zeros: their
    count, then the digits), which orders runs of any length as integers.
    The key is struct(runs, original text): arrays compare element by element
    with a proper prefix first, and equal run lists fall back to plain text
    order. Null stays null, so it loses to every version in max().
    """
    c = F.col(version) if isinstance(version, str) else version

    def as_number(d):
        digits = F.regexp_replace(d, r"^0+", "")
        return F.struct(F.length(digits).alias("len"), digits.alias("digits"))

    runs = F.transform(F.regexp_extract_all(c, F.lit(r"(\d+)"), 1), as_number)
    return F.when(c.isNotNull(), F.struct(runs.alias("runs"), c.alias("text")))
