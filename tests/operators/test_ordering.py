import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, physical_plan
from tetralens.operators import ordering, ranking
from tetralens.operators.frames import create_literal_df

SCHEMA = "team string, position int, amount bigint"
GROUP_SIZES = {"large": 300, None: 40, "single": 1}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        team: [rng.randint(-5, 9) for _ in range(size)]
        for team, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = [
        (team, *row)
        for team, amounts in groups.items()
        for row in enumerate(amounts, 1)
    ]
    random.Random(2).shuffle(rows)
    return create_literal_df(spark, rows, SCHEMA)


def test_row_numbers_are_consecutive_across_partitions(frame):
    numbered_df = ordering.with_row_numbers(
        frame.where("team = 'large'"), [F.desc("position")], "n"
    )
    assert_rows(
        numbered_df.select("position", "n"), [(301 - n, n) for n in range(1, 301)]
    )


def test_row_numbers_restart_in_each_group(frame):
    numbered_df = ordering.with_row_numbers(frame, ["position"], "n", by=["team"])
    assert [row.n - row.position for row in numbered_df.collect()] == [0] * sum(
        GROUP_SIZES.values()
    )


def test_running_sums_accumulate_across_partitions(frame, groups):
    sums_df = ordering.with_running_sums(frame, ["position"], ["amount"], by=["team"])
    expected = [
        (team, position, running_sum, sum(amounts))
        for team, amounts in groups.items()
        for position, running_sum in enumerate(accumulate(amounts), 1)
    ]
    assert_rows(sums_df.drop("amount"), expected)


def test_running_sums_with_skewed_group_sizes(spark):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 300, 150, id DIV 3) AS team", "id AS amount"
    )
    expected_df = df.selectExpr(
        "*",
        "sum(id) OVER (PARTITION BY team ORDER BY id)",
        "sum(id) OVER (PARTITION BY team)",
    )
    sums_df = ordering.with_running_sums(df, ["id"], ["amount"], by=["team"])
    assert_rows(sums_df, [tuple(row) for row in expected_df.collect()])


@pytest.mark.usefixtures("large_scale")
def test_materialized_partitions_are_not_reshuffled(spark, frame):
    tables_before = spark.catalog.listTables()
    sums_df = ordering.with_running_sums(frame, ["position"], ["amount"], by=["team"])
    shuffle_keys = re.findall(
        r"Exchange \w+partitioning\((\w+)", physical_plan(sums_df)
    )
    assert shuffle_keys == ["_group"]
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_lag_and_lead_values_cross_block_boundaries(
    frame, groups, monkeypatch, block_rows
):
    monkeypatch.setattr(ordering, "NEIGHBOUR_BLOCK_ROWS", block_rows)
    offsets = {"back": -3, "ahead": 1}
    result_df = ordering.with_offset_values(
        frame, "position", F.col("amount"), offsets, by=["team"]
    )
    amounts = {
        (team, pos): value
        for team in groups
        for pos, value in enumerate(groups[team], 1)
    }
    expected = [
        (team, pos, amounts.get((team, pos - 3)), amounts.get((team, pos + 1)))
        for team, pos in amounts
    ]
    assert_rows(result_df.drop("amount"), expected)


def test_empty_input_returns_no_rows(frame):
    assert ordering.with_row_numbers(frame.limit(0), ["position"], "n").count() == 0
    assert (
        ordering.with_running_sums(frame.limit(0), ["position"], ["amount"]).count()
        == 0
    )


def test_rank_stats_count_ties(spark):
    df = create_literal_df(spark, [(5,), (3,), (5,), (1,)], "x int")
    expected = [(5, 0, 2, 4), (5, 0, 2, 4), (3, 2, 3, 4), (1, 3, 4, 4)]
    assert_rows(ranking.with_rank_stats(df, F.col("x")), expected)


def test_exact_quantiles_interpolate(frame, groups):
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    expected = [
        (team, *np.quantile(groups[team], list(quantiles.values()))) for team in groups
    ]
    assert_rows(ranking.exact_quantiles(frame, "amount", quantiles, ["team"]), expected)


def test_top_k_per_group_breaks_ties_and_puts_nulls_last(spark):
    rows = [("a", 1, None), ("a", 3, 7), ("a", 2, 7), ("b", 1, None)]
    df = create_literal_df(spark, rows, SCHEMA)
    top_k_df = ranking.top_k_per_group(df, ["team"], "amount", ["position"], 2, "rank")
    assert_rows(top_k_df, [("a", 2, 7, 1), ("a", 3, 7, 2), ("b", 1, None, 1)])
