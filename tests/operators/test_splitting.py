import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, physical_plan
from tetralens.operators.splitting import train_test_split, with_folds


@pytest.mark.parametrize("n", [0, 1, 10, 4_097, 300_001])
def test_split_has_exact_test_size(spark, n):
    split = train_test_split(spark.range(n), "id")
    assert split.where("subset = 'test'").count() == math.ceil(n / 4)
    assert "Exchange" not in physical_plan(split)


def test_split_size_avoids_float_rounding_error(spark):
    assert (
        train_test_split(spark.range(100), "id", 0.07).where("subset = 'test'").count()
        == 7
    )


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(2_000)
    split = train_test_split(df, "id").collect()
    assert_rows(train_test_split(df.orderBy(F.desc("id")).repartition(3), "id"), split)
    assert train_test_split(df, "id", seed=7).collect() != split


def test_split_is_uniform_across_id_groups(spark):
    split = train_test_split(spark.range(20_000), "id")
    for grouping in ("id DIV 400", "id % 50"):
        fractions = (
            split.groupBy(F.expr(grouping))
            .agg(F.expr("avg(int(subset = 'test'))"))
            .collect()
        )
        assert all(abs(fraction - 0.25) < 0.09 for _, fraction in fractions)


@pytest.mark.parametrize(
    ("n", "sizes"), [(2, [1, 1, 0]), (9, [3, 3, 3]), (5_000, [1667, 1667, 1666])]
)
def test_larger_folds_come_first(spark, n, sizes):
    counts = Counter(row.fold for row in with_folds(spark.range(n), "id", 3).collect())
    assert [counts[fold] for fold in (1, 2, 3)] == sizes
