"""Running a NumPy or plain-Python step over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspark.session import ship_package

ROWS_PER_BATCH = 1000


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes; null becomes the empty text."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that few of its values are Python objects at a time."""
    return (batch.slice(k, ROWS_PER_BATCH) for k in range(0, batch.num_rows, ROWS_PER_BATCH))


def map_columns(df: DataFrame, step: Callable[[Iterator[dict]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``step`` to each partition: it takes column batches (dicts of lists) and yields batches
    as tuples of equally long columns (arrays or lists).

    Batches leave as they are made, so a partition never has to fit in the worker's memory.
    """
    ship_package(df.sparkSession)
    fields = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(fields)
        for columns in step(part.to_pydict() for batch in batches for part in _parts(batch)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

    return df.mapInArrow(run, fields)


def map_rows(df: DataFrame, step: Callable[[Iterator[dict]], Iterable[tuple]], schema: str) -> DataFrame:
    """Like ``map_columns``, for a ``step`` that yields single rows as tuples."""

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        rows = iter(step(batches))
        while held := list(islice(rows, ROWS_PER_BATCH)):
            yield tuple(zip(*held, strict=True))

    return map_columns(df, run, schema)
