"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a stored (uncompressed) deflate block. An archive nested in a payload can be
# mistaken for top-level records for at most this many bytes.
MAX_STORED_BYTES = 65_535

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES, _FEED_BYTES = 2**20, 2**13


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete, compressed WARC record."""


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names and its byte range in the compressed file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}".encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


class WarcReader:
    """Splittable reader for an open ``.warc.gz`` file that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``, reading past ``end`` if needed.

        The reader of the next split skips ahead until it finds a long run of valid records. That
        run is validated here, so corruption raises an error instead of being silently skipped.
        """
        end = min(end, self._size)
        position = self._first_record(start, end) if start else 0
        if position is None:
            return
        while position < end:
            yield (record := self._record_at(position))
            position = record.end
        self._check_run(position)

    def _first_record(self, start: int, end: int) -> int | None:
        while start < end:
            chunk = self._read(
                start, min(_FEED_BYTES, end - start) + len(GZIP_MAGIC) - 1
            )
            magic_offset = chunk.find(GZIP_MAGIC)
            if magic_offset < 0:
                start += _FEED_BYTES
                continue
            try:
                self._check_run(start + magic_offset)
            except CorruptArchiveError:
                start += magic_offset + 1
            else:
                return start + magic_offset
        return None

    def _check_run(self, start: int) -> None:
        position = start
        while position < self._size and position - start <= MAX_STORED_BYTES:
            position = self._record_at(position).end

    def _record_at(self, start: int) -> WarcRecord:
        content, end = self._member_at(start)
        header_bytes, _, body = content.partition(_BLANK_LINE)
        unfolded = (
            header_bytes.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        version, *lines = unfolded.split("\r\n")
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not version.startswith("WARC/") or not length.isdecimal():
            raise CorruptArchiveError(f"The member at byte {start} has no WARC header")
        if len(body) < int(length) or body[int(length) :].strip(b"\r\n"):
            raise CorruptArchiveError(
                f"The member at byte {start} is not exactly one record"
            )
        return WarcRecord(start, end, headers, body[: int(length)])

    def _member_at(self, start: int) -> tuple[bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _FEED_BYTES)
            if not compressed:
                raise CorruptArchiveError(f"The member at byte {start} is cut off")
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"The member at byte {start} is corrupt: {error}"
                ) from error
            position += len(compressed)
        return b"".join(chunks), position - len(decompressor.unused_data)

    def _read(self, start: int, size: int) -> bytes:
        end = min(start + size, self._size)
        if start >= end:
            return b""
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, start),
                start,
            )
        return self._buffer[start - self._buffer_start : end - self._buffer_start]
