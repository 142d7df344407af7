"""The malformed files in this module are synthetic test data."""

import io
import json
from datetime import datetime

import pytest

from tests.support import assert_rows, staged
from tetralens.plans.queries import load_comments_json
from tetralens.session import settings
from tetralens.sources import json_arrays
from tetralens.sources.scratch import materialize

INVALID_JSON_ARRAYS = [
    *[
        "",
        " ",
        "null",
        "7",
        '"text"',
        '{"a": 1}',
        "{}",
        '[{"a": 1}',
        '[{"a": "cut',
        "[[1]",
    ],
    *[
        "[1] [2]",
        "[1],[2]",
        "[1]]",
        "[1] junk",
        "[1],[0]]",
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
    ],
]


def load_elements(spark, *contents):
    files = staged(
        spark, {f"feed/{index}": text for index, text in enumerate(contents)}
    )
    with settings(spark, json_arrays.NO_VARIANT_SHREDDING_CONF):
        return materialize(
            json_arrays.to_raw_elements(json_arrays.read_elements(files))
        )


def test_accepts_only_a_single_valid_json_array(spark):
    contents = [*INVALID_JSON_ARRAYS, "[]", " [\n 1\n]\r\n"]
    records = json_arrays.read_elements(
        staged(spark, {f"feed/{t}": t for t in contents})
    )
    malformed = records.where("reason = 'bad_json' AND record_no = 0")
    assert_rows(malformed.select("raw"), [(text,) for text in INVALID_JSON_ARRAYS])
    assert json_arrays.to_raw_elements(records).count() == 1


@pytest.mark.parametrize("size", [1, 2, 7])
def test_split_elements_handles_small_chunk_sizes(size):
    def split(text):
        return [
            raw
            for raw, _ in json_arrays.split_elements(io.BytesIO(text.encode()), size)
        ]

    elements = [
        "12345",
        "-1.5e+10",
        '"é😀,]"',
        '{"a": [1, {"b": "\\""}]}',
        "[]",
        "true",
    ]
    assert split(" [ " + " ,\n".join(elements) + " ] ") == elements
    for text in INVALID_JSON_ARRAYS:
        with pytest.raises(ValueError):
            split(text)


def test_values_unsupported_by_variant_are_loaded_unchanged(spark, tmp_path):
    elements = [
        '{"a": 1e400}',
        f'{{"a": {"1234567" * 6}8}}',
        r'{"a": "x\ud83dy"}',
        "9" * 5_000,
    ]
    files = staged(spark, {"comments/1": f"[{', '.join(elements)}]"})
    files.write.parquet(f"{tmp_path}/stage_files.parquet")
    original_conf = spark.conf.getAll
    rows = sorted(load_comments_json(spark, str(tmp_path)).collect())
    assert [(row.v, row.key_count) for row in rows] == list(
        zip(elements, [1, 1, 1, None])
    )
    assert spark.conf.getAll == original_conf


def test_elements_round_trip_through_materialized_table(spark):
    elements = [
        {"a": "7", "b": None, "c": {"d": [1.5, 10**25]}, "é\n": "😀"},
        {},
        None,
        "x",
        [1],
        3,
    ]
    rows = sorted(
        json_arrays.as_json_text(load_elements(spark, json.dumps(elements))).collect()
    )
    assert [json.loads(row.v) for row in rows] == elements
    assert [row.element_no for row in rows] == [1, 2, 3, 4, 5, 6]
    assert [row.key_count for row in rows] == [4, 0, None, None, None, None]


def test_typed_fields_are_null_for_incompatible_values(spark):
    cases = {
        '{"n": 1, "at": "2024-01-02 03:04:05.5", "s": "a\\n"}': (
            1,
            datetime(2024, 1, 2, 3, 4, 5, 500_000),
            "a\n",
        ),
        '{"n": "-07", "at": "2024-01-02", "s": ""}': (-7, None, ""),
        '{"n": "x", "n": 2, "s": "null"}': (2, None, "null"),
        '{"n": 1.0, "at": 1700000000, "s": 5}': (None, None, None),
        '{"n": true, "at": "2024-01-02T03:04:05Z", "s": ["a"]}': (None, None, None),
        '{"n": 9223372036854775808, "S": "wrong case"}': (None, None, None),
        '{"n": " 1", "s": null}': (None, None, None),
        '[{"n": 1}]': (None, None, None),
        "null": (None, None, None),
    }
    fields = json_arrays.typed_field_exprs(
        {"n": "bigint", "at": "timestamp_ntz", "s": "string"}
    )
    assert_rows(
        load_elements(spark, f"[{','.join(cases)}]").selectExpr(*fields), cases.values()
    )


def test_key_profile_counts_objects_and_files(spark):
    elements = load_elements(
        spark,
        '[{"a": 1, "b": null}, {"a": 2.5, "A": [], "b": {}}, 4]',
        '[{"a": 1e3, "b": 1, "b": true}, {"a": "1"}]',
    )
    expected = [
        ("a", "number", 3, 2),
        ("a", "string", 1, 1),
        ("A", "array", 1, 1),
        ("b", "null", 1, 1),
        ("b", "object", 1, 1),
        ("b", "boolean", 1, 1),
    ]
    assert_rows(json_arrays.profile_keys(elements), expected)
