"""Label sets of a series.

Samples carry labels as array<struct<name, value>> in no particular order. A
series is identified by its metric plus the label set with empty-valued
labels removed (empty and absent mean the same) and sorted by name, so two
deliveries of one series compare equal whatever order their labels came in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_labels(labels: Column | str = "labels") -> Column:
    """Drop empty-valued labels and sort the rest by (name, value)."""
    col = F.col(labels) if isinstance(labels, str) else labels
    # array_contains is true when an empty value is present and null when a
    # null value is: only those rows pay for the lambda filter.
    dirty = F.coalesce(F.array_contains(col["value"], F.lit("")), F.lit(True))
    kept = F.when(dirty, F.filter(col, lambda x: x["value"].isNotNull() & (x["value"] != F.lit("")))).otherwise(col)
    return F.sort_array(kept)


def label_value(name: str, labels: Column | str = "labels") -> Column:
    """Value of one label, null when the label is absent or empty.

    Looks the name up with array_position over the names array rather than a
    lambda, so the expression compiles into whole-stage generated code.
    """
    col = F.col(labels) if isinstance(labels, str) else labels
    found = F.get(col["value"], F.array_position(col["name"], F.lit(name)) - F.lit(1))
    return F.nullif(found, F.lit(""))


def labels_text(labels: Column | str = "labels") -> Column:
    """Printable form of a sorted label set: name="value" pairs joined by commas."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array_join(
        F.transform(col, lambda x: F.concat(x["name"], F.lit('="'), x["value"], F.lit('"'))),
        ",",
    )
