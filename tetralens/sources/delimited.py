"""Strict, auditable parsing of staged comma-, pipe- and tab-delimited files.

Each file has one header line, and fields map to columns by position. Double-quoted fields may
contain separators, line breaks and doubled quotes. Values are not trimmed; empty fields are null.

Spark's CSV source silently repairs malformed quoting and can't report a bad record's position. A
load must account for every record, so records and fields are split with regular expressions
instead. Each file is parsed in the task that reads it, without shuffling records.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.functions.parsing import TEXT_PATTERNS, parse_text_sql
from tetralens.functions.quoting import sql_name, sql_string, sql_strings
from tetralens.operators.frames import with_columns_once
from tetralens.sources.filesystem import require_input
from tetralens.sources.stage import MAX_RECORD_BYTES, READ_BYTES, StagedFile, map_files

# Every repeated group is possessive, so matching takes linear time and constant stack on any input.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_LINE_BREAKS = r"(?:\r?\n)*+"

_UNQUOTED_FIELDS = """
    transform(written, field -> CASE
        WHEN field IN ('', '""') THEN NULL
        WHEN startswith(field, '"') THEN replace(substr(field, 2, length(field) - 2), '""', '"')
        ELSE field END)"""


@dataclass(frozen=True)
class FeedLayout:
    """A feed's schema (ordered column names and types) and field separator."""

    columns: Mapping[str, str]
    separator: str = ","

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields")
        unsupported_types = set(self.columns.values()) - {"string", *TEXT_PATTERNS}
        if unsupported_types:
            raise ValueError(f"Unsupported field types: {sorted(unsupported_types)}")

    @property
    def record_pattern(self) -> str:
        """Regex that captures one record, even if malformed, without its line terminator."""
        separator = re.escape(self.separator)
        field = (
            rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^{separator}\r\n]+|\r(?!\n))*+'
        )
        return f"({field}(?:{separator}{field})*+)"

    @property
    def field_pattern(self) -> str:
        """Regex that captures the next field up to its separator and stops at malformed quoting."""
        separator = re.escape(self.separator)
        return rf'\G("{_QUOTED_CONTENT_PATTERN}"|(?!")[^{separator}]*){separator}'


def read_records(files: DataFrame, layout: FeedLayout) -> DataFrame:
    """Split staged files into records and validate them in a single scan.

    Returns ``path, record_no, raw, fields, reason, field_no``. ``reason`` is null for a valid
    record, ``bad_shape`` if its quoting or field count is wrong, and ``bad_value`` if the field at
    ``field_no`` can't be parsed as its type. Record and field numbers are 1-based. A file that
    can't be fully decompressed produces only record 0, with reason ``bad_archive``.
    """
    if "content" in files.columns:
        data_record_pattern = (
            rf"\G(?:\A[^\n]*+)?+{_LINE_BREAKS}(?!\z){layout.record_pattern}"
        )
        exploded = F.posexplode(
            F.regexp_extract_all("content", F.lit(data_record_pattern))
        )
        records = files.select("path", exploded).selectExpr(
            "path", "pos + 1L record_no", "col raw"
        )
    else:
        schema = "path string, record_no bigint, raw binary"
        records = map_files(files, partial(_read_file, layout), schema)
    return _validate_records(
        records.withColumn("raw", F.col("raw").cast("string")), layout
    )


def split_records(
    stream: BinaryIO, layout: FeedLayout, read_bytes: int = READ_BYTES
) -> Iterator[bytes]:
    """Yield the records after the header, reading the stream in chunks to bound memory use."""
    record_regex = re.compile(f"{_LINE_BREAKS}{layout.record_pattern}".encode())
    pattern = re.compile(rb"[^\n]*+()")
    remainder = b""
    while chunk := stream.read(max(read_bytes, len(remainder))):
        buffer, offset = remainder + chunk, 0
        # A match that reaches the end of the buffer may continue in the next chunk.
        while (match := pattern.match(buffer, offset)).end() < len(buffer):
            if match[1]:
                yield match[1]
            pattern, offset = record_regex, match.end()
        remainder = buffer[offset:]
        if len(remainder) > MAX_RECORD_BYTES:
            raise ValueError(
                f"A quote seems never to be closed after {remainder[:200]!r}"
            )
    if last_record := pattern.match(remainder)[1]:
        yield last_record


def read_line_records(spark: SparkSession, path: str, layout: FeedLayout) -> DataFrame:
    """Like ``read_records``, but for files without multiline fields.

    Spark splits these files across tasks, so record numbers are unknown and ``record_no`` is null.
    """
    require_input(spark, path)
    # Unlike the text source, the CSV source can skip the header of a file that it splits. With a
    # newline separator and quoting disabled, it returns each line as a single field.
    lines = spark.read.csv(path, "raw string", sep="\n", quote="", header=True)
    records = lines.selectExpr(
        "_metadata.file_path AS path", "bigint(NULL) AS record_no", "raw"
    )
    return _validate_records(records, layout)


def typed_column_exprs(layout: FeedLayout) -> list[str]:
    """Return SQL expressions that cast a valid record's ``fields`` to named, typed columns."""
    return [
        f"try_cast(get(fields, {position}) AS {type_name}) AS {sql_name(name)}"
        for position, (name, type_name) in enumerate(layout.columns.items())
    ]


def _read_file(layout: FeedLayout, file: StagedFile) -> Iterator[tuple]:
    if file.is_damaged_archive():
        yield file.path, 0, None
        return
    with file.open() as stream:
        for record_no, raw in enumerate(split_records(stream, layout), 1):
            yield file.path, record_no, raw


def _validate_records(records: DataFrame, layout: FeedLayout) -> DataFrame:
    types_expr = f"array({sql_strings(layout.columns.values())})"
    records = with_columns_once(records, written=F.expr(_split_fields_expr(layout)))
    records = with_columns_once(
        records,
        fields=F.expr(_UNQUOTED_FIELDS),
        shaped=F.expr(_is_well_formed_expr(layout)),
    )
    records = with_columns_once(
        records,
        misfit=F.expr(f"IF(shaped, {_first_invalid_field_expr(types_expr)}, 0)"),
    )
    return records.selectExpr(
        "path",
        "record_no",
        "raw",
        "fields",
        """CASE WHEN raw IS NULL THEN 'bad_archive' WHEN NOT shaped THEN 'bad_shape'
                WHEN misfit > 0 THEN 'bad_value' END AS reason""",
        "CAST(nullif(misfit, 0) AS int) AS field_no",
    )


def _split_fields_expr(layout: FeedLayout) -> str:
    terminated = f"concat(raw, {sql_string(layout.separator)})"
    return f"""IF(
        contains(raw, '"'),
        regexp_extract_all({terminated}, {sql_string(layout.field_pattern)}),
        split(raw, {sql_string(re.escape(layout.separator))}))"""


def _is_well_formed_expr(layout: FeedLayout) -> str:
    rejoined = f"concat_ws({sql_string(layout.separator)}, written)"
    return f"size(written) = {len(layout.columns)} AND {rejoined} = raw"


def _first_invalid_field_expr(types_expr: str) -> str:
    type_checks = " ".join(
        f"WHEN type = '{type_name}' THEN {parse_text_sql('field', type_name)} IS NULL"
        for type_name in TEXT_PATTERNS
    )
    is_invalid = f"(field, type) -> CASE WHEN field IS NULL THEN false {type_checks} ELSE false END"
    return f"array_position(zip_with(fields, {types_expr}, {is_invalid}), true)"
