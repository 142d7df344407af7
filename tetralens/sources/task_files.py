"""List, read and write files from inside tasks, on any filesystem that Arrow supports."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem


def iter_folder_entries(uri: str) -> Iterator[FileInfo]:
    """Iterate over a folder's direct children, skipping Hadoop's ``.crc`` checksum files.

    Locally mounted folders are listed lazily. On other filesystems, Arrow can only return the
    full listing at once.
    """
    filesystem, path = _resolve_uri(uri)
    if isinstance(filesystem, LocalFileSystem):
        return _iter_mounted_entries(filesystem, path)
    entries = filesystem.get_file_info(FileSelector(path))
    checksum_names = {f".{entry.base_name}.crc" for entry in entries}
    return (entry for entry in entries if entry.base_name not in checksum_names)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it to ``uri`` once it is complete.

    A failed task leaves behind a hidden temporary file, which readers skip, and its retry writes
    to the same target path.
    """
    filesystem, path = _resolve_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        yield file
    filesystem.move(temp_path, path)


def _iter_mounted_entries(
    filesystem: LocalFileSystem, folder: str
) -> Iterator[FileInfo]:
    with os.scandir(folder) as children:
        for child in children:
            stem = child.name[1:-4]
            if (
                stem
                and child.name == f".{stem}.crc"
                and os.path.exists(f"{folder}/{stem}")
            ):
                continue
            if (
                entry := filesystem.get_file_info(child.path)
            ).type != FileType.NotFound:
                yield entry


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop paths are not percent-encoded.
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
