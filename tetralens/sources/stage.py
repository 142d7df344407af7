"""Read a stage (files waiting to be loaded) as a table with one row per file.

Each row has the file's ``path`` relative to the stage, ``modified_at`` and ``size_bytes``. Files
packed into a table also have their ``content``. Files in a folder have a ``uri`` instead and are
streamed by tasks, so they can be of any size and may be gzip-compressed.
"""

import gzip
import io
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.operators.frames import create_literal_df, union_all
from tetralens.operators.python_tasks import flat_map
from tetralens.sources.filesystem import qualify_path, require_input
from tetralens.sources.scratch import materialize
from tetralens.sources.task_files import iter_folder_entries, open_file

STAGE_SCHEMA = "path string, modified_at timestamp_ntz, content string"

# Exceptions raised when reading a truncated or corrupt gzip file.
ARCHIVE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

# Files are read in chunks of this size. Only a single record or element has to fit in memory.
READ_BYTES = 4 * 2**20
MAX_RECORD_BYTES = 256 * 2**20

_GZIP_MAGIC = b"\x1f\x8b"
_TASK_BYTES = 32 * 2**20
_OPEN_COST_BYTES = 64 * 2**10


def read_stage(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file under a folder, or per file packed into a ``.parquet`` table.

    Unlike Spark's file sources, this includes empty files and names starting with ``_`` or ``.``.
    """
    require_input(spark, location)
    if location.rstrip("/").endswith(".parquet"):
        packed_df = spark.read.schema(STAGE_SCHEMA).parquet(location)
        return packed_df.withColumn(
            "size_bytes", F.octet_length("content").cast("bigint")
        )
    return _list_folder(spark, qualify_path(spark, location))


def feed_from_path(prefixes: Mapping[str, str]) -> Column:
    """Return the feed with the longest prefix matching the file's path, or null if none match."""
    feed = F.lit(None).cast("string")
    for name in sorted(prefixes, key=lambda name: len(prefixes[name])):
        feed = F.when(F.col("path").startswith(prefixes[name]), name).otherwise(feed)
    return feed


def is_in_feed(feed: str, prefixes: Mapping[str, str]) -> Column:
    """Return a pushdown-friendly predicate for files that ``feed_from_path`` maps to ``feed``."""
    feed_prefix, path = prefixes[feed], F.col("path")
    predicate = path.startswith(feed_prefix)
    for other_prefix in prefixes.values():
        if other_prefix != feed_prefix and other_prefix.startswith(feed_prefix):
            predicate &= ~path.startswith(other_prefix)
    return predicate


class StagedFile:
    """A handle for reading one staged file inside a task."""

    def __init__(
        self, path: str, content: bytes | None = None, uri: str | None = None
    ) -> None:
        self.path = path
        self._content = content
        self._uri = uri

    def is_compressed(self) -> bool:
        """Return whether the file starts with the gzip magic bytes, regardless of its extension."""
        with self.open() as stream:
            return isinstance(stream, gzip.GzipFile)

    @contextmanager
    def open(self) -> Iterator[BinaryIO]:
        """Open the file as a binary stream, decompressing it if it is gzipped."""
        with open_file(self._uri) if self._uri else io.BytesIO(self._content) as stream:
            is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
            stream.seek(0)
            yield gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream

    def is_damaged_archive(self) -> bool:
        """Return whether the file is gzipped and cannot be fully decompressed."""
        with self.open() as stream:
            try:
                while isinstance(stream, gzip.GzipFile) and stream.read(READ_BYTES):
                    pass
            except ARCHIVE_ERRORS:
                return True
        return False


def map_files(
    files: DataFrame, read_file: Callable[[StagedFile], Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``read_file`` over the files, repartitioning first if they come from a folder."""
    if "uri" in files.columns:
        count, size = files.selectExpr(
            "count(*)", "zeroifnull(sum(size_bytes))"
        ).first()
        num_partitions = min(
            math.ceil((size + count * _OPEN_COST_BYTES) / _TASK_BYTES), count
        )
        sources = files.select("path", "uri").repartition(max(num_partitions, 1))
    else:
        sources = files.select("path", F.col("content").cast("binary"))
    return flat_map(sources, lambda **source: read_file(StagedFile(**source)), schema)


def find_compressed_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` of each compressed file, including truncated or corrupt ones."""
    return map_files(
        files, lambda file: [(file.path,)] * file.is_compressed(), "path string"
    )


def _list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List files breadth-first on the executors, without collecting paths to the driver."""

    def list_entries(path: str) -> Iterator[tuple]:
        for entry in iter_folder_entries(f"{root}/{path}"):
            if entry.is_file:
                yield path + entry.base_name, entry.mtime_ns // 1_000, entry.size
            else:
                yield f"{path}{entry.base_name}/", None, None

    schema = "path string, modified_at timestamp_ntz, size_bytes bigint"
    levels = []
    folders = create_literal_df(spark, [("",)], "path string")
    num_folders = 1
    while num_folders:
        repartitioned = folders.repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        )
        levels.append(materialize(flat_map(repartitioned, list_entries, schema)))
        folders = levels[-1].where("size_bytes IS NULL").select("path")
        num_folders = folders.count()
    files = union_all(levels).where("size_bytes IS NOT NULL")
    return files.withColumn("uri", F.concat(F.lit(f"{root}/"), "path"))
