"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tetralens.session import settings
from tetralens.sources.filesystem import create_temp_folder, remove_owned_folder

# Without this, a finished query's shuffle files remain until its plan is garbage-collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each Arrow batch sent to Python has several off-heap copies; Spark's default size is 64 MB.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}

_scratch_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back on a local temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(
        create_temp_folder(spark, tempfile.gettempdir(), "tetralens")
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that lasts for the application's lifetime."""
    return create_temp_folder(spark, get_shared_folder(spark), "tetralens")


def materialize(df: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a scan of that table.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and
    gives the optimizer accurate size statistics.

    With ``bucket_by``, later windows and aggregations whose keys include that column avoid a
    shuffle. Each task writes one file per bucket it encounters, so each input partition should
    contain few distinct values of that column.
    """
    folder = create_scratch_folder(df.sparkSession)
    with settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        table = _write_scratch_table(df, f"{folder}/rows", bucket_by)
    _scratch_folder_by_table[table] = folder
    _tables_in_scope.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``; they must not be read afterwards."""
    for table in tables:
        if folder := _scratch_folder_by_table.pop(table, None):
            remove_owned_folder(table.sparkSession, folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release every table materialized inside the ``with`` block on exit."""
    scoped_tables: list[DataFrame] = []
    token = _tables_in_scope.set(scoped_tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        release(*scoped_tables)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its scratch tables and shuffle files."""
    with scratch_scope(), settings(spark, _SHUFFLE_CLEANUP_CONF):
        table = materialize(compute())
        _tables_in_scope.get().remove(table)
    _tables_in_scope.get([]).append(table)
    return table


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, preserving partitioning and the order within partitions."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _write_scratch_table(df: DataFrame, path: str, bucket_by: str | None) -> DataFrame:
    spark = df.sparkSession
    if bucket_by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    # Bucketing metadata is only available through the catalog. Dropping the table is safe: the
    # resolved scan retains the metadata, and an external table's files are not deleted.
    table_name = f"tetralens_{uuid4().hex}"
    num_buckets = min(
        spark._jconf.numShufflePartitions(), spark._jconf.bucketingMaxBuckets()
    )
    df.write.bucketBy(num_buckets, bucket_by).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
