"""Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tetralens.sources.filesystem import qualify_path, require_input

FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_stage_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files arriving in a stage folder as ``(path, modified_at, content)`` rows.

    Files whose names start with ``_`` or ``.`` are treated as still being written and skipped.
    """
    files = _read_file_stream(
        spark, folder, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
    )
    root = qualify_path(spark, folder).split(":", 1)[1].strip("/")
    without_scheme = "regexp_replace(_metadata.file_path, '^[^:]*:/*', '')"
    # url_decode uses form encoding, so escape plus signs to avoid decoding them as spaces.
    decoded_path = f"url_decode(replace({without_scheme}, '+', '%2B'))"
    return files.select(
        F.expr(f"substr({decoded_path}, {len(root) + 2}) AS path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the rows of the Parquet files arriving in a folder."""
    return _read_file_stream(spark, folder, "parquet", schema, files_per_batch)


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int,
) -> DataFrame:
    require_input(spark, folder)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch)
        # By default, Spark skips files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .load(folder)
    )
