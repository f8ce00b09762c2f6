"""Run a Python function over Arrow batches of a DataFrame in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

# Rows handed to an operator at once. Texts average a few kB and reach some
# hundred kB, so a slice stays at a few MB.
SLICE_ROWS = 256


def map_slices(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: StructType, rows: int = SLICE_ROWS
) -> DataFrame:
    """Call make() once a task, then the function it returns on slices of at most ``rows`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield work(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's strings; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def extended(df: DataFrame, **columns: str | DataType) -> StructType:
    """df's schema with more columns, given as name=type."""
    schema = StructType(list(df.schema.fields))
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return schema
