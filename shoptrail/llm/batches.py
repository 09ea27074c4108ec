"""Helpers for processing text in Python in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

BATCH_BYTES = 2 << 20


def map_texts(
    df: DataFrame, batch_fn: Callable[[list[bytes]], Sequence], columns_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns defined in ``columns_ddl``.

    ``batch_fn`` takes a batch of UTF-8 encoded texts and returns the values of each new column.
    """
    new_fields = StructType.fromDDL(columns_ddl)
    schema = StructType([*df.drop("text").schema, *new_fields])
    types = to_arrow_schema(new_fields).types
    names = schema.names

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            new_columns = map(pa.array, batch_fn(batch["text"].to_pylist()), types)
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *new_columns], names
            )

    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        map_batches, schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_bytes`` of ``text``, exceeding it by at most one row."""
    for batch in filter(len, batches):
        slice_ids = pc.binary_length(batch["text"]).to_numpy().cumsum() // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


def chunked(
    items: Iterable[T], weight: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its total weight reaches ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
