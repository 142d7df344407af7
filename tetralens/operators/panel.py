"""Operators for panel data: tables uniquely keyed by ``unit`` and an integer ``period``."""

import math
from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_double
from tetralens.operators.frames import collect_if_small, create_literal_df, union_all
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize, release

# With at most this many periods, period effects are solved on the driver as one linear system.
MAX_DIRECT_PERIODS = 400

# Whole-stage code generation is disabled for aggregations with more than 100 fields.
_ANCHORS_PER_PASS = 45
_MAX_ITERATIONS = 1_000
# Both tolerances are relative to the within-unit sum of squares.
_CONVERGENCE_TOLERANCE = 1e-22
_COLLINEARITY_TOLERANCE = 1e-12


def aggregate_against_anchors(
    panel_df: DataFrame, value: str, anchors: Iterable[int], agg_template: str
) -> DataFrame:
    """Aggregate each period against each anchor period, over the units observed in both.

    ``agg_template`` is a SQL aggregate over the period's rows, where ``{anchor}`` is a placeholder
    for the same unit's ``value`` in the anchor period. Returns ``period, anchor, result``, omitting
    null results.

    Each unit's anchor values are pivoted into columns and joined to its rows, which avoids a
    pairwise self-join.
    """
    result_dfs = [
        create_literal_df(
            panel_df.sparkSession, [], "period bigint, anchor bigint, result double"
        )
    ]
    for chunk in batched(anchors, _ANCHORS_PER_PASS):
        anchor_columns = {
            anchor: f"_anchor_{index}" for index, anchor in enumerate(chunk)
        }
        pivoted_df = panel_df.groupBy("unit").agg(
            *[
                F.expr(f"max(IF(period = {anchor}, {value}, NULL)) {name}")
                for anchor, name in anchor_columns.items()
            ]
        )
        map_entries_sql = ", ".join(
            f"{anchor}L, {agg_template.format(anchor=name)}"
            for anchor, name in anchor_columns.items()
        )
        result_dfs.append(
            lookup_join(panel_df, pivoted_df, ["unit"])
            .groupBy("period")
            .agg(F.expr(f"map({map_entries_sql}) AS results"))
            .selectExpr("period", "explode(results) AS (anchor, result)")
        )
    return union_all(result_dfs).where("result IS NOT NULL")


def two_way_fixed_effects(
    panel_df: DataFrame, outcome: str, treatment: str
) -> DataFrame:
    """Regress an outcome on a treatment with unit and period fixed effects.

    Returns one row: ``estimate, std_error, n_obs, unit_count, treated_rows``. The standard error is
    clustered by unit, without a small-sample correction. The estimate and standard error are null
    if the treatment is collinear with the fixed effects. The panel may be unbalanced, or consist of
    disconnected components that share no period.

    Unit effects are absorbed by demeaning within units, which leaves only the period effects to
    solve for (Frisch-Waugh-Lovell).
    """
    observations_df = materialize(
        panel_df.selectExpr(
            "unit", "period", f"double({treatment}) AS d", f"double({outcome}) AS y"
        )
    )
    demeaned_df = materialize(_demean_by_unit(_drop_singleton_periods(observations_df)))
    unit_stats_df = materialize(
        lookup_join(
            demeaned_df, _estimate_period_effects(demeaned_df, ["d", "y"]), ["period"]
        )
        .groupBy("unit")
        .agg(
            F.expr("sum(d * d) AS spread"),
            F.expr("regr_sxx(y - effect_y, d - effect_d) AS sxx"),
            F.expr("regr_sxy(y - effect_y, d - effect_d) AS sxy"),
        )
    )
    within_sum_squares, sxx, sxy = unit_stats_df.selectExpr(
        "sum(spread)", "sum(sxx)", "sum(sxy)"
    ).first()
    estimate = std_error = None
    if within_sum_squares and sxx > _COLLINEARITY_TOLERANCE * within_sum_squares:
        estimate = sxy / sxx
        std_error = (
            math.sqrt(
                _sum_expression(
                    unit_stats_df, f"pow(sxy - {sql_double(estimate)} * sxx, 2)"
                )
            )
            / sxx
        )
    return observations_df.agg(
        F.lit(estimate).cast("double").alias("estimate"),
        F.lit(std_error).cast("double").alias("std_error"),
        F.expr("count(*) AS n_obs"),
        F.expr("count(DISTINCT unit) AS unit_count"),
        F.expr("count_if(d != 0) AS treated_rows"),
    )


def _drop_singleton_periods(rows: DataFrame) -> DataFrame:
    """Drop single-row periods, which their fixed effect fits exactly and so add no information."""
    multi_row_periods_df = (
        rows.groupBy("period").count().where("count > 1").select("period")
    )
    return lookup_join(rows, materialize(multi_row_periods_df), ["period"])


def _demean_by_unit(rows: DataFrame) -> DataFrame:
    unit_means_df = rows.groupBy("unit").agg(
        F.expr("1 / count(*) AS share"),
        F.avg("d").alias("mean_d"),
        F.avg("y").alias("mean_y"),
    )
    return lookup_join(rows, unit_means_df, ["unit"]).selectExpr(
        "unit", "period", "share", "d - mean_d AS d", "y - mean_y AS y"
    )


def _estimate_period_effects(
    demeaned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate the period fixed effects of each demeaned column, as ``effect_<column>``."""
    periods_df = demeaned_df.groupBy("period").agg(
        F.count("*").alias("rows"), *[F.sum(name).alias(name) for name in columns]
    )
    period_rows = collect_if_small(periods_df, MAX_DIRECT_PERIODS)
    if period_rows is not None:
        return _solve_directly(demeaned_df, sorted(period_rows), columns)
    effects_df = periods_df = materialize(periods_df)
    for name in columns:
        effects_df = effects_df.join(
            _solve_iteratively(demeaned_df, periods_df, name), "period"
        )
    return effects_df.drop("rows", *columns)


def _solve_directly(
    demeaned_df: DataFrame, period_rows: list[Row], columns: Sequence[str]
) -> DataFrame:
    period_index = {row.period: i for i, row in enumerate(period_rows)}
    normal_matrix = np.diag([float(row.rows) for row in period_rows])
    overlaps_df = aggregate_against_anchors(
        demeaned_df, "share", period_index, "sum({anchor})"
    )
    for period, anchor, overlap in overlaps_df.collect():
        normal_matrix[period_index[period], period_index[anchor]] -= overlap
    totals = np.array([[row[name] for row in period_rows] for name in columns]).T
    # After scaling by period size, the eigenvalues lie in [0, 1], with one zero eigenvalue per
    # connected component.
    scale = np.array([row.rows**-0.5 for row in period_rows])[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(scale * normal_matrix * scale.T)
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    basis = scale * eigenvectors[:, is_nonzero]
    effects = basis / eigenvalues[is_nonzero] @ basis.T @ totals
    schema = ", ".join(
        ["period bigint", *[f"effect_{name} double" for name in columns]]
    )
    rows = [(period, *effects[i]) for period, i in period_index.items()]
    return create_literal_df(demeaned_df.sparkSession, rows, schema)


def _solve_iteratively(
    demeaned_df: DataFrame, periods_df: DataFrame, column: str
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing vectors as columns of a per-period table."""
    unit_periods_df = demeaned_df.select("unit", "period")
    state_df = periods_df.selectExpr(
        "period",
        "rows",
        "0D AS effect",
        f"{column} AS residual",
        f"{column} / rows AS direction",
    )
    tolerance = _CONVERGENCE_TOLERANCE * _sum_expression(
        demeaned_df, f"{column} * {column}"
    )
    error = _sum_expression(state_df, "residual * residual / rows")
    checkpoints: list[DataFrame] = []
    for _ in range(_MAX_ITERATIONS):
        if error <= tolerance:
            return state_df.selectExpr("period", f"effect AS effect_{column}")
        state_df = materialize(_apply_normal_operator(state_df, unit_periods_df))
        release(*checkpoints)
        checkpoints = [state_df]
        step_size = error / _sum_expression(state_df, "direction * image")
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        )
        previous_error = error
        error = _sum_expression(state_df, "residual * residual / rows")
        next_direction = F.col("residual") / F.col(
            "rows"
        ) + error / previous_error * F.col("direction")
        state_df = state_df.withColumn("direction", next_direction)
    raise ArithmeticError(
        f"Period effects did not converge in {_MAX_ITERATIONS} iterations"
    )


def _apply_normal_operator(
    state_df: DataFrame, unit_periods_df: DataFrame
) -> DataFrame:
    """Multiply ``direction`` by the normal matrix: demean it within units and sum it by period."""
    directions_df = lookup_join(
        unit_periods_df, state_df.select("period", "direction"), ["period"]
    )
    unit_means_df = directions_df.groupBy("unit").agg(F.avg("direction").alias("mean"))
    with_means_df = lookup_join(unit_periods_df, unit_means_df, ["unit"])
    mean_sums_df = with_means_df.groupBy("period").agg(F.sum("mean").alias("means"))
    matrix_vector_product = F.expr("rows * direction - means")
    return (
        state_df.join(mean_sums_df, "period")
        .withColumn("image", matrix_vector_product)
        .drop("means")
    )


def _sum_expression(df: DataFrame, expression: str) -> float:
    return df.selectExpr(f"sum({expression})").first()[0]
