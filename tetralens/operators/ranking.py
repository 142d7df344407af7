"""Top-k lists, ranks and exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_double
from tetralens.operators.ordering import with_running_sums
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``; ``tiebreakers`` sort ascending, nulls last."""
    return df.orderBy(*_ranking_order(measure, tiebreakers)).limit(k)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark keeps only ``k`` rows per group and task before the shuffle, so large groups are safe.
    """
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(*_ranking_order(measure, tiebreakers))
    )
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def with_rank_stats(df: DataFrame, value: Column) -> DataFrame:
    """Add counts that rank each row's non-null value against all rows.

    Adds ``rows_above`` (greater values), ``rows_at_or_above`` (greater or equal values, including
    the current row) and ``rows_in_all`` (the total row count).
    """
    values_df = materialize(df.withColumn("_value", value))
    value_counts = values_df.groupBy("_value").agg(F.count("*").alias("rows"))
    rank_stats = with_running_sums(
        value_counts, [F.desc("_value")], ["rows"]
    ).selectExpr(
        "_value",
        "running_rows - rows AS rows_above",
        "running_rows AS rows_at_or_above",
        "total_rows AS rows_in_all",
    )
    return lookup_join(values_df, rank_stats, ["_value"]).drop("_value")


def exact_quantiles(
    df: DataFrame, value: str, quantiles: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute the named quantiles per group, interpolating at q * (n - 1) over n non-null values.

    Avoids Spark's ``percentile``, which holds all distinct values of a group in one task's memory.
    """
    value_counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("value"))
        .agg(F.count("*").alias("rows"))
    )
    ranked = with_running_sums(value_counts, ["value"], ["rows"], by)
    return ranked.groupBy(*by).agg(
        *[
            F.expr(_interpolated_quantile_sql(quantile)).alias(name)
            for name, quantile in quantiles.items()
        ]
    )


def _interpolated_quantile_sql(quantile: float) -> str:
    position = f"{sql_double(quantile)} * (total_rows - 1)"
    lower = f"min(value) FILTER (WHERE running_rows > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_rows > ceil({position}))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def _ranking_order(measure: str, tiebreakers: Sequence[str]) -> list[Column]:
    return [
        F.desc_nulls_last(measure),
        *[F.asc_nulls_last(name) for name in tiebreakers],
    ]
