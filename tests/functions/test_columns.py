import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tetralens.functions.dates import seconds_between, years_between
from tetralens.functions.hashing import row_fingerprint
from tetralens.functions.numeric import (
    decode,
    floor_to_bin,
    indicator,
    percent,
    positive_log,
)
from tetralens.functions.quoting import sql_string
from tetralens.functions.text import count_keywords, tokenize, tokenize_preserving_case
from tetralens.operators.frames import create_literal_df


def evaluate(spark, column, data_type, values):
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_log_is_null_unless_finite_and_positive(spark):
    values = [math.e, 0.0, -1.0, math.inf, math.nan, None]
    assert evaluate(spark, positive_log("x"), "double", values) == [1.0] + [None] * 5


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(spark, percent(F.lit(1), "x"), "bigint", [4, 0]) == [25.0, None]


def test_floor_to_bin_rounds_towards_negative_infinity(spark):
    assert evaluate(spark, floor_to_bin("x"), "double", [-0.5, 0.0, 9.9]) == [-1, 0, 9]
    assert evaluate(spark, floor_to_bin("x", 0.5), "double", [-0.1, 0.7]) == [-0.5, 0.5]


def test_indicator_of_null_is_zero(spark):
    assert evaluate(spark, indicator(F.col("x") > 1), "int", [2, 1, None]) == [1, 0, 0]


def test_decode_returns_default_for_unknown_and_null_codes(spark):
    label = decode("x", {1: "one", 2: "two"}, "other")
    assert evaluate(spark, label, "int", [1, 2, 9, None]) == [
        "one",
        "two",
        "other",
        "other",
    ]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("boundary", [1, 1, -1, None]), ("elapsed", [0, 1, -1, None])],
)
def test_years_between(spark, mode, expected):
    start = F.expr("TIMESTAMP_NTZ '2020-12-31 00:00:00'")
    ends = [datetime(2021, 1, 1), datetime(2021, 12, 31), datetime(2019, 6, 1), None]
    assert (
        evaluate(spark, years_between(start, "x", mode), "timestamp_ntz", ends)
        == expected
    )


def test_seconds_between_ignores_daylight_saving_time(spark):
    seconds = seconds_between(F.expr("TIMESTAMP_NTZ '2024-03-10 01:30:00'"), "x")
    in_dst_gap = [datetime(2024, 3, 10, 2, 30, 0, 1)]
    assert evaluate(spark, seconds, "timestamp_ntz", in_dst_gap) == [
        Decimal("3600.000001")
    ]


def test_tokenize_handles_unicode(spark):
    texts = [
        "Mid-range, CAFÉ!\N{NO-BREAK SPACE}a_b ½",
        "cafe\N{COMBINING ACUTE ACCENT} 😀 𠮷",
        " ",
        None,
    ]
    expected = [["midrange", "café", "a_b", "½"], ["cafe", "𠮷"], [], []]
    assert evaluate(spark, tokenize("x"), "string", texts) == expected


def test_tokenize_preserving_case_keeps_case_and_inner_punctuation(spark):
    text = '"Wasn\'t" a GOOD... (x) 😀 😀😀 a.b ?! “ok”'
    expected = ["Wasn't", "GOOD", "😀😀", "a.b", "“ok”"]
    assert evaluate(spark, tokenize_preserving_case("x"), "string", [text]) == [
        expected
    ]


def test_count_keywords_counts_every_occurrence(spark):
    counts = count_keywords("x", ["a", "b"])
    assert evaluate(spark, counts, "array<string>", [["a", "c", "a", "b"], []]) == [
        3,
        0,
    ]


def test_row_fingerprint_distinguishes_values_shifted_across_columns(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ("ab", "c"), ("a", "bc")]
    df = create_literal_df(spark, rows * 2, "x string, y string")
    assert df.select(*row_fingerprint(["x", "y"]).values()).distinct().count() == len(
        rows
    )


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.master}", "tab\t\n%_"]
)
def test_sql_string_round_trips_special_characters(spark, text):
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text
