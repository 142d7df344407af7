"""Write web pages to WARC archives, and read archives of any size in parallel."""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.llm.batches import CHUNK_BYTES, slice_batches, as_utf8_bytes
from tetralens.llm.documents import sparse_left_join
from tetralens.llm.warc_records import (
    WarcReader,
    CorruptArchiveError,
    WarcRecord,
    encode_base32,
    compress_record,
)
from tetralens.operators.python_tasks import Batches, Columns, flat_map, map_batches
from tetralens.operators.skew import lookup_join
from tetralens.sources.filesystem import qualify_path, require_input
from tetralens.sources.scratch import materialize
from tetralens.sources.tables import ResultFolder
from tetralens.sources.task_files import new_file, open_file

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_record string, "
    "url string, date string, page_id bigint, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder and return the file list.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the minimum
    ``page_id`` (nulls last) is stored as a response, and the others as revisits that refer to it.
    A row with the same id and payload as a response is also written as a response. Null ``html`` is
    treated as empty, a null ``url`` becomes ``about:blank``, and invalid URI characters are
    percent-encoded.

    Each task writes one file, which is fully overwritten on retry. Empty input produces no archives.
    """
    spark = pages.sparkSession
    output = ResultFolder(spark, folder)
    output_dir = qualify_path(spark, folder)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for chunk in slice_batches(batches, "text", CHUNK_BYTES)
            for row in chunk.to_pylist()
        )
        if first_row := next(rows, None):
            name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
            num_records = 0
            num_bytes = 0
            with new_file(f"{output_dir}/{name}") as file:
                for row in chain([first_row], rows):
                    num_bytes += file.write(
                        compress_record(*_build_record(timestamp, **row), level)
                    )
                    num_records += 1
            yield [name], [num_records], [num_bytes]

    joined = _join_original_pages(pages, min_revisit_bytes)
    return output.write(
        "files",
        map_batches(joined, write_partition, "file string, records long, bytes long"),
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Recursively read a folder's ``.warc.gz`` files into a DataFrame with ``RECORD_SCHEMA``.

    No index is needed. Files are divided into splits of ``split_bytes`` (default:
    ``spark.sql.files.maxPartitionBytes``), and each record belongs to the split in which it starts.
    ``payload_digest`` is computed from the payload, or taken from the header for revisits. A
    corrupt archive fails the read.
    """
    require_input(spark, folder)
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    splits = files.where("length > 0").selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )

    def read_split(path: str, start: int) -> Iterator[tuple]:
        with open_file(path) as file:
            try:
                for record in WarcReader(file).records(start, start + split_bytes):
                    yield path, *_record_to_row(record)
            except CorruptArchiveError as error:
                error.add_note(f"Reading {path}")
                raise

    num_partitions = min(
        max(splits.count(), 1), 16 * spark.sparkContext.defaultParallelism
    )
    return flat_map(
        splits.repartitionByRange(num_partitions, "path", "start"),
        read_split,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` from the record that each revisit refers to.

    ``records`` is scanned more than once, so prune unused columns and materialize it first.
    """
    originals = (
        records.where("record_type != 'revisit'")
        .select(
            F.col("record_id").alias("refers_to_record"),
            F.struct(*columns).alias("original"),
        )
        .dropDuplicates(["refers_to_record"])
    )
    has_reference = F.expr("record_type <=> 'revisit' AND refers_to_record IS NOT NULL")
    revisits = lookup_join(
        records.where(has_reference), originals, ["refers_to_record"], "left"
    )
    return records.where(~has_reference).unionByName(revisits, allowMissingColumns=True)


def _join_original_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the minimum ``page_id`` among pages with a duplicate payload.

    Duplicates are found by shuffling digests only; then only the affected pages are shuffled.
    """
    hashed = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string").cast("binary"),
        as_utf8_bytes("html"),
    ).withColumn("digest", F.unhex(F.sha1("text")))
    duplicate_digests = (
        hashed.where(F.length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return sparse_left_join(hashed, materialize(duplicate_digests), "digest")


def _build_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    text: bytes,
    digest: bytes,
    original: int | None,
) -> tuple[dict[str, object], bytes]:
    is_revisit = original is not None and original != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _derive_record_id(original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return headers, _HTTP_HEADER_TEMPLATE % len(text) + (b"" if is_revisit else text)


def _derive_record_id(page_id: int | None, digest: bytes) -> str:
    """Return a deterministic id, so a revisit can refer to a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest.hex()}').urn}>"


def _record_to_row(record: WarcRecord) -> tuple:
    get_header = record.headers.get
    payload = record.payload
    if get_header("warc-type") == "revisit":
        digest = get_header("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        digest = encode_base32(hashlib.sha1(payload).digest())
    header_names = ("type", "record-id", "refers-to", "target-uri", "date")
    page_id = int(get_header("page-id")) if get_header("page-id") else None
    return (
        record.start,
        *[get_header(f"warc-{name}") for name in header_names],
        page_id,
        digest,
        payload,
    )
