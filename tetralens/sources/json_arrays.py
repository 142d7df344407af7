"""Ingest staged files that each contain one JSON array, producing one row per element."""

import codecs
import json
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.functions.parsing import json_type, parse_json_field_sql
from tetralens.functions.quoting import sql_name
from tetralens.operators.frames import with_columns_once
from tetralens.operators.python_tasks import flat_map
from tetralens.sources.filesystem import require_input
from tetralens.sources.stage import MAX_RECORD_BYTES, READ_BYTES, StagedFile, map_files

# Without this setting, the Parquet writer stores a key's integer values as decimals when that key
# also has fractional values.
NO_VARIANT_SHREDDING_CONF = {"spark.sql.variant.inferShreddingSchema": "false"}

_RECORD_SCHEMA = (
    "path string, record_no bigint, reason string, raw string, tidied string"
)
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_SEPARATOR = re.compile(r"[ \t\r\n]*([,\]])")


def read_elements(files: DataFrame) -> DataFrame:
    """Split staged files into the raw JSON text of their array elements, numbered from 1.

    Returns ``path, record_no, reason, field_no, raw`` plus ``tidied`` for ``to_raw_elements``. A
    file that is not a single valid JSON array produces only record 0, with reason ``bad_json`` and
    the start of its content, or with reason ``bad_archive`` if it can't be decompressed.
    """
    return _with_null_field_no(map_files(files, _read_file, _RECORD_SCHEMA))


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_elements``, but for JSON Lines files.

    Spark splits these files across tasks, so line numbers are unknown and ``record_no`` is null.
    """
    require_input(spark, path)
    lines = spark.read.text(path).where(r"value RLIKE r'\S'")
    lines = lines.selectExpr("_metadata.file_path AS path", "binary(value) AS line")
    return _with_null_field_no(flat_map(lines, _parse_line, _RECORD_SCHEMA))


def to_raw_elements(records: DataFrame) -> DataFrame:
    """Return ``path, element_no, v, raw``: each valid element as a variant and as source text.

    The source text is kept because variants can be lossy; for example, very long numbers are
    rounded.
    """
    parsed = with_variants(records.where("reason IS NULL"))
    return parsed.selectExpr("path", "int(record_no) AS element_no", "v", "raw")


def with_variants(records: DataFrame) -> DataFrame:
    """Parse valid records into the variant column ``v``. Duplicate keys keep their last value."""
    json_text = F.expr("IF(reason IS NULL, coalesce(tidied, raw), NULL)")
    return with_columns_once(records, v=F.try_parse_json(json_text))


def typed_field_exprs(columns: Mapping[str, str]) -> list[str]:
    """Return SQL expressions that extract the given keys from ``v`` as typed columns."""
    return [
        f"{parse_json_field_sql('v', name, type_name)} AS {sql_name(name)}"
        for name, type_name in columns.items()
    ]


def as_json_text(elements: DataFrame) -> DataFrame:
    """Return raw elements as JSON text, with a key count for those that are objects."""
    key_count = F.expr("array_size(map_keys(try_cast(v AS map<string, variant>)))")
    return elements.select(
        "path", "element_no", F.col("raw").alias("v"), key_count.alias("key_count")
    )


def profile_keys(elements: DataFrame) -> DataFrame:
    """Count objects and distinct files by top-level key and JSON type."""
    entries = elements.selectExpr(
        "path", "explode(try_cast(v AS map<string, variant>)) AS (json_key, value)"
    )
    return entries.groupBy(
        "json_key", F.expr(json_type("value")).alias("json_type")
    ).agg(
        F.count("*").alias("element_count"),
        F.count_distinct("path").alias("file_count"),
    )


def split_elements(
    stream: BinaryIO, read_bytes: int = READ_BYTES
) -> Iterator[tuple[str, bool]]:
    """Yield the text of each array element and whether it contains duplicate keys.

    Raises ``ValueError`` as soon as it detects that the stream is not exactly one JSON array.
    """
    reader = _JsonArrayReader(stream, read_bytes)
    if not reader.take("["):
        raise ValueError("Expected an array")
    at_end = reader.take("]")
    while not at_end:
        text, at_end = reader.take_element()
        yield text, reader.saw_repeated_key
    if not reader.take(""):
        raise ValueError("Expected nothing after the array")


class _JsonArrayReader:
    """Streaming JSON array reader that runs the standard decoder over a sliding buffer."""

    def __init__(self, stream: BinaryIO, read_bytes: int) -> None:
        self._stream = stream
        self._read_bytes = read_bytes
        self._utf8 = codecs.getincrementaldecoder("utf-8")()
        self._text = ""
        self._place = 0
        self.saw_repeated_key = False
        # Only the syntax is validated here. Passing NaN and Infinity to int() rejects them.
        self._decoder = json.JSONDecoder(
            object_pairs_hook=self._note_keys, parse_int=len, parse_constant=int
        )

    def take(self, token: str) -> bool:
        """Skip whitespace, then consume ``token`` and return True if it's next. "" matches EOF."""
        self._place = _WHITESPACE.match(self._text, self._place).end()
        while self._place == len(self._text) and self._read_more():
            self._place = _WHITESPACE.match(self._text).end()
        matched = self._text[self._place : self._place + 1] == token
        self._place += len(token) * matched
        return matched

    def take_element(self) -> tuple[str, bool]:
        """Consume the next element and return its text and whether it is the last one."""
        self.saw_repeated_key = False
        while True:
            start = _WHITESPACE.match(self._text, self._place).end()
            try:
                end = self._decoder.raw_decode(self._text, start)[1]
            except (json.JSONDecodeError, RecursionError):
                separator = None
            else:
                separator = _SEPARATOR.match(self._text, end)
            if separator:
                self._place = separator.end()
                return self._text[start:end], separator[1] == "]"
            if len(self._text) - start > MAX_RECORD_BYTES or not self._read_more():
                raise ValueError("Expected an element")

    def _read_more(self) -> bool:
        remainder = self._text[self._place :]
        chunk = self._stream.read(max(self._read_bytes, len(remainder)))
        self._text, self._place = (
            remainder + self._utf8.decode(chunk, final=not chunk),
            0,
        )
        return bool(chunk)

    def _note_keys(self, pairs: list[tuple]) -> None:
        self.saw_repeated_key |= len(dict(pairs)) < len(pairs)


def _read_file(file: StagedFile) -> Iterator[tuple]:
    """Validate the whole file, then yield its records. Large files are parsed twice."""
    if file.is_damaged_archive():
        yield file.path, 0, "bad_archive", None, None
        return
    buffered_records, total_size = [], 0
    try:
        for record in _iter_file_records(file):
            total_size += len(record[3]) + 1
            if total_size <= READ_BYTES:
                buffered_records.append(record)
    except ValueError:
        with file.open() as stream:
            yield file.path, 0, "bad_json", stream.read(READ_BYTES).decode(
                errors="replace"
            ), None
    else:
        yield from (
            buffered_records if total_size <= READ_BYTES else _iter_file_records(file)
        )


def _iter_file_records(file: StagedFile) -> Iterator[tuple]:
    with file.open() as stream:
        for record_no, (text, has_duplicate_keys) in enumerate(
            split_elements(stream), 1
        ):
            # Spark rejects objects with duplicate keys, so re-serialize to deduplicate them.
            deduplicated = json.dumps(json.loads(text)) if has_duplicate_keys else None
            yield file.path, record_no, None, text, deduplicated


def _parse_line(path: str, line: bytes) -> list[tuple]:
    try:
        ((*_, text, deduplicated),) = _iter_file_records(
            StagedFile(path, b"[%b]" % line)
        )
    except ValueError:
        return [(path, None, "bad_json", line.decode(errors="replace"), None)]
    return [(path, None, None, text, deduplicated)]


def _with_null_field_no(df: DataFrame) -> DataFrame:
    return df.withColumn("field_no", F.lit(None).cast("int"))
