"""Full-match label patterns.

Selector patterns must match the whole label value, with `.` matching any
character (newlines included); an absent label is matched as the empty
string. Spark's rlike searches for a match anywhere, so the pattern is
anchored at both ends of the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def anchored(pattern: str) -> str:
    """Java regex that accepts exactly the strings `pattern` fully matches."""
    return r"\A(?s:" + pattern + r")\z"


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the value, or "" when it is null, fully matches `pattern`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("")).rlike(anchored(pattern))


def label_equals(col: Column | str, value: str) -> Column:
    """Literal label match; an absent label equals the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit("")) == F.lit(value)
