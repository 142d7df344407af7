"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or folder matches the path, which may be a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_input(spark: SparkSession, path: str) -> None:
    """Fail fast with a clear ``FileNotFoundError`` if an input path doesn't exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No input found at {path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted on exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    create_owned_folder(spark, folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def create_owned_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it doesn't exist. Only folders created here can be removed later."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        _owned_folders.add(folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively if this process created it; otherwise do nothing."""
    if folder in _owned_folders:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
        _owned_folders.discard(folder)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def publish_folder(spark: SparkSession, staging_folder: str, folder: str) -> None:
    """Rename a fully written staging folder to its final path."""
    fs, staging_path = _resolve_hadoop_path(spark, staging_folder)
    if not fs.rename(staging_path, _resolve_hadoop_path(spark, folder)[1]):
        raise OSError(f"Could not rename {staging_folder} to {folder}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
