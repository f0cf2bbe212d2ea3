"""Reading whole texts in Arrow batches, and storing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.session import scratch_path

# Text bytes that a task works on at once. A longer text forms a slice alone.
SLICE_BYTES = 2 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about `limit` bytes of text each, so memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)
        pa.default_memory_pool().release_unused()  # workers outlive their tasks


def utf8_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return pc.fill_null(batch.column(column), "").cast(pa.binary()).to_pylist()


def string_texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts as strings; a null text is empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as Parquet to the shared working folder and read again.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
