"""Run this library's Python code on the executors, over Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tetralens.sources.filesystem import create_temp_folder, qualify_path, write_bytes
from tetralens.sources.scratch import get_shared_folder

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_BATCH_ROWS, _BATCH_BYTES = 10_000, 4 * 2**20
_CONVERSION_BATCH_BYTES = 2**20

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields array-like columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        # Use the system allocator, since Arrow's default retains freed memory in every idle worker.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(batches):
            arrays = [
                pa.array(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Map each row, such as a file name, to any number of rows without holding them all in memory.

    ``func`` receives the row's columns as keyword arguments.
    """

    def expand_rows(batches: Batches) -> Iterator[Columns]:
        buffered_rows, buffered_bytes = [], 0
        for input_row in (
            input_row for batch in batches for input_row in _iter_rows(batch)
        ):
            for row in func(**input_row):
                buffered_rows.append(row)
                buffered_bytes += sum(
                    [len(value) for value in row if isinstance(value, str | bytes)]
                )
                if len(buffered_rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield list(zip(*buffered_rows, strict=True))
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield list(zip(*buffered_rows, strict=True))

    return map_batches(df, expand_rows, schema)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    context = spark.sparkContext
    package_root = Path(__file__).parents[1]
    with _ship_lock:
        if context in _shipped_contexts or not package_root.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_root.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_root.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_temp_folder(spark, get_shared_folder(spark), 'code')}/{package_root.name}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        context.addPyFile(qualify_path(spark, path))
        _shipped_contexts.add(context)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Convert rows to dicts in small chunks, as Python strings use up to 4x the memory of Arrow's."""
    if batch.nbytes <= _CONVERSION_BATCH_BYTES or len(batch) <= 1:
        yield from batch.to_pylist()
    else:
        yield from _iter_rows(batch.slice(0, len(batch) // 2))
        yield from _iter_rows(batch.slice(len(batch) // 2))
