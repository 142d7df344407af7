"""Tests for reading and writing WARC files. All pages and corrupt archives here are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows
from tetralens.llm.queries import warc_round_trip
from tetralens.llm.warc import read_warc, write_warc
from tetralens.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    compress_record,
)
from tetralens.operators.frames import create_literal_df
from tetralens.sources.tables import read_table

PAGES = [
    *[(n, f"https://example.org/{n}", generate_text(n % 150, 200)) for n in range(200)],
    *[(n, "https://example.org/hot", "<p>hot</p>") for n in range(200, 300)],
    *[(n, None, html) for n, html in enumerate(EDGE_CASE_TEXTS, 300)],
    (-1, "https://example.org/a b\r\nWARC-Type: é", "a\r\n\r\nWARC/1.1\r\n\r\n"),
    (400, "https://example.org/long", generate_text("long", 200_000)),
    *[(500, "https://example.org/twice", "twice")] * 2,
    (501, "", "twice"),
    (None, None, "twice"),
    (None, None, "no id"),
]


def pages(spark, rows):
    df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df).repartition(3)


def reference_report(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = min(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if canonical_id in (None, page_id)
            else ("revisit", canonical_id)
        )
        yield (page_id, len(payload), digest, *type_and_ref)


def read_in_splits(content, split_size):
    starts = range(0, len(content), split_size)
    splits = (
        WarcReader(pa.BufferReader(content)).records(start, start + split_size)
        for start in starts
    )
    return [record.block for records in splits for record in records]


def make_archive(blocks, level=6):
    return b"".join(
        compress_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


@pytest.mark.parametrize("size", [1, 2, 97, 10_000])
def test_each_record_belongs_to_exactly_one_split(size):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        make_archive([b"a", b"b"]),
        b"end",
    ]
    assert read_in_splits(make_archive(blocks, level=0), size) == blocks


def test_large_nested_archive_is_not_parsed_as_records():
    rng = random.Random(0)
    blocks = [
        b"first",
        make_archive([rng.randbytes(2_000) for _ in range(150)]),
        b"last",
    ]
    for level in (0, 6):
        assert read_in_splits(make_archive(blocks, level), 20_000) == blocks


@pytest.mark.parametrize("size", [3_000, 70_000, 10**6])
@pytest.mark.parametrize("place", [0, 5_000, 71_000, 139_999, -5])
def test_truncated_or_corrupt_archive_raises(size, place):
    rng = random.Random(1)
    content = bytearray(make_archive([rng.randbytes(4_000) for _ in range(50)]))
    with pytest.raises(CorruptArchiveError):
        read_in_splits(bytes(content[: place or 1]), size)
    content[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_in_splits(bytes(content), size)


@pytest.mark.usefixtures("large_scale")
def test_warc_round_trip_on_edge_cases_and_pages_table(spark, data_dir, tmp_path):
    pages(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(warc_round_trip(spark, str(tmp_path)), reference_report(PAGES))
    rows = read_table(spark, data_dir, "pages").collect()
    assert_rows(warc_round_trip(spark, data_dir), reference_report(rows))


def test_archives_are_standard_gzip_and_readable_in_small_splits(spark, tmp_path):
    output_dir = tmp_path / "my crawl%"
    date = datetime(2030, 1, 2, 3, 4, 5, tzinfo=UTC)
    manifest = write_warc(pages(spark, PAGES), str(output_dir), 11, date).collect()
    assert len(manifest) > 2 and sum(entry.records for entry in manifest) == len(PAGES)
    decompressed = b"".join(
        gzip.decompress((output_dir / entry.file).read_bytes()) for entry in manifest
    )
    assert decompressed.count(b"\r\nWARC-Date: 2030-01-02T03:04:05Z\r\n") == len(PAGES)
    assert (
        b"WARC-Target-URI: https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9\r\n"
        in decompressed
    )

    records_df = read_warc(spark, str(output_dir), split_bytes=1_000)
    expected = [
        (
            (n, "revisit", b"")
            if n in range(150, 200)
            else (n, "response", (html or "").encode())
        )
        for n, _, html in PAGES
    ]
    assert_rows(records_df.select("page_id", "record_type", "payload"), expected)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
