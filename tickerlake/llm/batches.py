"""Arrow batches of a bounded size for the Python steps over texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one step handles at once; a longer text comes alone.
SLICE_BYTES = 2 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` so that ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = [x or 0 for x in pc.binary_length(batch.column(column)).to_pylist()]
        first = held = 0
        for row, size in enumerate(sizes):
            if held + size > limit and row > first:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)
    # Workers outlive their tasks, and Arrow would keep the largest batches' memory.
    pa.default_memory_pool().release_unused()


def bound_batches(spark: SparkSession, limit: int = SLICE_BYTES) -> None:
    """Bound the bytes that Spark hands to Python at once, unless the session does.

    Batches are otherwise counted in rows, some of which hold very long texts.
    Larger ones than a step handles at once only take memory, on both sides.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(limit))


def texts_of(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` and the whole text of ``docs``, a null text being empty."""
    bound_batches(docs.sparkSession)
    return docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).alias("text"))
