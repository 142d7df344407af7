"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.operators.python_tasks import Batches, Columns, map_batches

# Intermediate arrays use about 30 times as much memory as the input text.
CHUNK_BYTES = 2**20


def as_utf8_bytes(column: str = "text") -> Column:
    """Cast a string column to a binary column named ``text``.

    Nulls become empty bytes, and invalid UTF-8 is preserved.
    """
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch, list[bytes]], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows and its texts.

    The ``text`` column must have been selected with ``as_utf8_bytes``.
    """
    return map_batches(
        df, lambda batches: (func(*c) for c in iter_text_chunks(batches)), schema
    )


def iter_text_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(chunk, texts)`` pairs with about ``CHUNK_BYTES`` of text, never splitting a row."""
    return (
        (chunk, chunk["text"].to_pylist())
        for chunk in slice_batches(batches, "text", CHUNK_BYTES)
    )


def slice_batches(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Split batches at row boundaries into slices of about ``target_bytes`` of a binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *runs(sizes_to_offsets(sizes)[:-1] // target_bytes), strict=True
        ):
            yield batch.slice(start, length)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values between consecutive offsets; empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose rows hold the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_column(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def collect_arrays(df: DataFrame) -> list[np.ndarray]:
    """Collect numeric columns to the driver as NumPy arrays; ``df`` must be of bounded size."""
    return [column.to_numpy() for column in df.toArrow().columns]
