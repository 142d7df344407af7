"""All malformed records in this module are synthetic test data."""

import io
import random
from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.support import assert_rows, physical_plan, staged
from tetralens.sources.delimited import (
    FeedLayout,
    split_records,
    read_records,
    typed_column_exprs,
)

STRING_COLUMNS = {"a": "string", "b": "string"}


def read(spark, content, layout):
    records = read_records(staged(spark, {"feed/1": content}), layout)
    rejects = records.where("reason IS NOT NULL").select(
        "record_no", "reason", "field_no", "raw"
    )
    return (
        records.where("reason IS NULL").selectExpr(*typed_column_exprs(layout)),
        rejects,
    )


def reference_parse_records(content, separator):
    """Parse character by character, yielding each record's fields or None for invalid quoting."""
    text = content.partition("\n")[2]
    fields = []
    value = ""
    state = "start"
    is_valid = True
    pos = 0
    while pos <= len(text):
        char = "\r\n" if text.startswith("\r\n", pos) else text[pos : pos + 1]
        pos += len(char) or 1
        if state == "quoted" and char:
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"' and state != "plain":
            state, value = "quoted", value + '"' * (state == "closed")
        elif char == separator:
            fields = [*fields, value or None]
            value = ""
            state = "start"
        elif char in ("\n", "\r\n", ""):
            if fields or state != "start":
                yield (
                    [*fields, value or None] if is_valid and state != "quoted" else None
                )
            fields = []
            value = ""
            state = "start"
            is_valid = True
        else:
            value = value + char
            is_valid = is_valid and state != "closed"
            state = "plain"


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_random_files_match_reference_parser(spark, separator):
    rng = random.Random(separator)
    tokens = [
        "a",
        "é😀",
        " ",
        "\\",
        '"',
        '""',
        '"x"',
        separator,
        separator,
        "\n",
        "\r\n",
        "\r",
    ]
    files = {
        f"feed/{n}": "h\n" + "".join(rng.choices(tokens, k=n % 25))
        for n in range(3_000)
    }
    records = read_records(staged(spark, files), FeedLayout(STRING_COLUMNS, separator))
    expected = [
        (path, record_no, fields if fields and len(fields) == 2 else None)
        for path, content in files.items()
        for record_no, fields in enumerate(
            reference_parse_records(content, separator), 1
        )
    ]
    actual = records.selectExpr("path", "record_no", "IF(reason IS NULL, fields, NULL)")
    assert "Exchange" not in physical_plan(actual)
    assert_rows(actual, expected)

    raw_records_by_path = defaultdict(list)
    for path, _, raw in sorted(records.select("path", "record_no", "raw").collect()):
        raw_records_by_path[path].append(raw.encode())
    for path, content in files.items():
        for chunk_size in (1, 3, 100):
            streamed = split_records(
                io.BytesIO(content.encode()),
                FeedLayout(STRING_COLUMNS, separator),
                chunk_size,
            )
            assert list(streamed) == raw_records_by_path[path]


def test_string_values_are_preserved(spark):
    content = 'A,B\r\n"x, ""y""\r\nz", p \r\n\r\nc:\\d\\,NULL\n"",\n5" disk,"open end"'
    rows, rejects = read(spark, content, FeedLayout(STRING_COLUMNS))
    expected = [
        ('x, "y"\r\nz', " p "),
        ("c:\\d\\", "NULL"),
        (None, None),
        ('5" disk', "open end"),
    ]
    assert_rows(rows, expected)
    assert rejects.isEmpty()


def test_rejects_include_position_and_reason(spark):
    content = 'h\n1,"two\nlines",3\n\n1,x\n1,x,y\nx,"x"x,3\n1,"never closed,3\n1,x,3\n'
    _, rejects = read(
        spark, content, FeedLayout({"a": "bigint", "b": "string", "c": "bigint"})
    )
    expected = [
        (2, "bad_shape", None, "1,x"),
        (3, "bad_value", 3, "1,x,y"),
        (4, "bad_shape", None, 'x,"x"x,3'),
        (5, "bad_shape", None, '1,"never closed,3\n1,x,3\n'),
    ]
    assert_rows(rejects, expected)


@pytest.mark.parametrize(
    ("type_name", "valid", "invalid"),
    [
        (
            "bigint",
            {"-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)},
            ["+1", " 1", "1\n", "1.0", "1e3", "-", "٣", str(2**63)],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)},
            ["2023-02-29", "2024-2-9", "2024", "0000-01-01", "2024-02-29 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-01-02T03:04:05.1234567": datetime(2024, 1, 2, 3, 4, 5, 123456),
            },
            [
                "2024-01-02",
                "2024-01-02 24:00:00",
                "2024-01-02 03:04:60",
                "2024-01-02T03:04:05Z",
            ],
        ),
    ],
)
def test_typed_values_are_parsed_strictly(spark, type_name, valid, invalid):
    content = "h\n" + "\n".join(f'"{text}"' for text in [*valid, *invalid])
    rows, rejects = read(spark, content, FeedLayout({"x": type_name}))
    assert_rows(rows, [(value,) for value in valid.values()])
    assert rejects.where("reason = 'bad_value' AND field_no = 1").count() == len(
        invalid
    )


@pytest.mark.parametrize("content", ["", "A,B", "A,B\r\n", "\n\n"])
def test_files_without_records_yield_no_rows_or_rejects(spark, content):
    assert all(df.isEmpty() for df in read(spark, content, FeedLayout(STRING_COLUMNS)))


def test_parses_large_field_with_escaped_quotes(spark):
    rows, _ = read(
        spark, 'h\n"' + 'a""\n' * 200_000 + '",b', FeedLayout(STRING_COLUMNS)
    )
    assert rows.first() == ('a"\n' * 200_000, "b")


def test_layout_rejects_invalid_separator_and_unsupported_type():
    with pytest.raises(ValueError, match="separate"):
        FeedLayout(STRING_COLUMNS, '"')
    with pytest.raises(ValueError, match="Unsupported"):
        FeedLayout({"a": "map<int,int>"})
