import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, physical_plan, write_files
from tetralens.operators import dictionary, frames
from tetralens.operators.frames import (
    collect_if_small,
    create_literal_df,
    with_columns_once,
)
from tetralens.operators.histogram import histogram
from tetralens.sources.csv_files import read_text_columns


def test_with_columns_once_prevents_inlining_into_filters(spark):
    digest_df = with_columns_once(
        spark.range(9), digest=F.md5(F.col("id").cast("string"))
    )
    assert (
        physical_plan(digest_df.where("digest > 'a' AND digest < 'e'")).count("md5(")
        == 1
    )


def test_collect_if_small_returns_none_above_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


def test_ensure_parallelism_repartitions_large_unsplittable_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROW_GROUP_BYTES", 1)
    parallelism = spark.sparkContext.defaultParallelism
    csv_df = read_text_columns(
        spark, write_files(tmp_path, {"1.csv": "x\n" + '"a\nb"\n' * 999})
    )
    assert (
        csv_df.rdd.getNumPartitions(),
        frames.ensure_parallelism(csv_df).rdd.getNumPartitions(),
    ) == (1, parallelism)
    assert "Exchange" not in physical_plan(
        frames.ensure_parallelism(spark.range(999, numPartitions=parallelism))
    )


def test_shape_and_preview(spark):
    df = spark.range(9).selectExpr("id", "nullif(-id, -8) AS place")
    assert_rows(frames.shape(df), [(9, 2)])
    assert frames.preview(df, "place", 2).collect() == [(7, -7), (6, -6)]


@pytest.mark.parametrize(("words", "size"), [(100, 99), (1, 99), (100, 30)])
def test_dictionary_entries_align_with_tokens(spark, monkeypatch, words, size):
    monkeypatch.setattr(dictionary, "MAX_INLINE_WORDS", words)
    monkeypatch.setattr(dictionary, "MAX_INLINE_ENTRY_BYTES", size)
    weights = {f"w{i}": i / 7 for i in range(30)} | {'a"b\\': 1.0, "café": 2.0}
    token_rows = [(["w3", "none", "café", "w3"],), (list(weights),), ([],), ([],)]
    result_df = dictionary.with_dictionary_entries(
        create_literal_df(spark, token_rows, "tokens array<string>"),
        "tokens",
        create_literal_df(spark, weights.items(), "word string, weight double"),
        "entries",
    )
    expected = [
        (tokens, [weights.get(token) for token in tokens]) for (tokens,) in token_rows
    ]
    assert_rows(result_df.select("tokens", "entries.weight"), expected)
    assert ("Join" in physical_plan(result_df)) == ((words, size) != (100, 99))


def test_histogram_bins_include_left_edge(spark):
    edges = [-15 + 45 * i / 61 for i in range(62)]
    values = [
        *edges,
        *[math.nextafter(edge, -99) for edge in edges],
        30.1,
        math.nan,
        None,
    ]
    df = create_literal_df(spark, [(value,) for value in values], "x double")
    expected = [(n, edges[n], edges[n + 1], 3 if n == 60 else 2) for n in range(61)]
    assert_rows(histogram(df, "x", -15, 30, 61), expected)
