"""Sharp regression discontinuity: estimate the jump in an outcome at a running variable's cutoff.

Values equal to the cutoff belong to the right side. Inputs use the points schema described in
``local_polynomial``.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.causal.local_polynomial import (
    Moments,
    side_moments,
    with_residual_variance,
)
from tetralens.functions.distributions import (
    normal_critical_value,
    normal_two_sided_p_value,
)
from tetralens.functions.quoting import sql_double
from tetralens.operators.frames import create_literal_df
from tetralens.operators.regression import CONFIDENCE_LEVEL, P_VALUE_DECIMALS

MIN_POINTS_FOR_INFERENCE = 4


class Inference(NamedTuple):
    """A jump estimate with its z-test and confidence interval."""

    method: str
    estimate: float | None = None
    std_error: float | None = None
    z_value: float | None = None
    p_value: float | None = None
    ci_low: float | None = None
    ci_high: float | None = None


def jump_by_bandwidth(
    points: DataFrame, bandwidths: Sequence[float] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Compute the local linear limits at 0 and their difference per bandwidth ``h`` in one pass."""
    within_bandwidth = points.withColumn("h", _explode_values(bandwidths)).where(
        "abs(x) < h"
    )
    jumps = (
        _fit_local_linear(
            within_bandwidth.withColumn("w", F.expr("1 - abs(x) / h")), "h"
        )
        .groupBy("h")
        .agg(
            *_side_count_columns(),
            F.expr(_left_value_sql("intercept")),
            F.expr(_right_value_sql("intercept")),
        )
        .toDF("h", "n_left", "n_right", "left_limit", "right_limit")
        .withColumn("estimate", F.expr("right_limit - left_limit"))
    )
    return _fill_missing_keys(jumps, "h", bandwidths)


def jump_by_cutoff(
    points: DataFrame,
    cutoffs: Sequence[float] = (9, 12, 15, 18, 21, 24),
    bandwidth: float = 3,
) -> DataFrame:
    """Estimate the jump at each cutoff, with a heteroskedasticity-robust standard error.

    Expects uncentred points. A jump at a placebo cutoff, where treatment does not change, casts
    doubt on the estimate at the true cutoff.
    """
    within_bandwidth = (
        points.withColumn("cutoff", _explode_values(cutoffs))
        .withColumn("x", F.expr("x - cutoff"))
        .where(F.abs("x") < bandwidth)
        .withColumns({"w": 1 - F.abs("x") / bandwidth, "above": F.col("x") >= 0})
    )
    side_fits = F.broadcast(_fit_local_linear(within_bandwidth, "cutoff"))
    influence = "w * (s2 - s1 * x) / determinant"
    squared_residuals = "ss + n * pow(y - intercept - slope * x, 2)"
    jumps = (
        within_bandwidth.join(side_fits, ["cutoff", "above"])
        .groupBy("cutoff")
        .agg(
            *_side_count_columns(),
            F.expr(
                f"{_right_value_sql('intercept')} - {_left_value_sql('intercept')} AS estimate"
            ),
            F.expr(
                f"sqrt(sum(pow({influence}, 2) * ({squared_residuals}))) AS std_error"
            ),
        )
        .withColumn("std_error", F.expr("IF(estimate IS NULL, NULL, std_error)"))
    )
    return _fill_missing_keys(jumps, "cutoff", cutoffs)


def infer_jump(points: DataFrame, h: float, b: float) -> tuple[Inference, Inference]:
    """Return conventional and robust inference for the jump at 0.

    The conventional estimate compares local linear fits with bandwidth ``h``. The robust estimate
    subtracts their bias, estimated from local quadratic fits with bandwidth ``b``, and its standard
    error accounts for that correction (Calonico, Cattaneo and Titiunik 2014).
    """
    points_with_variance = with_residual_variance(points.where(F.abs("x") < max(h, b)))
    linear_moments, quadratic_moments = side_moments(
        points_with_variance, [(h, h), (b, b)], order=2
    )
    if (
        min(side.points for side in (*linear_moments, *quadratic_moments))
        < MIN_POINTS_FOR_INFERENCE
    ):
        return Inference("conventional"), Inference("robust")
    below, above = map(_estimate_limits, linear_moments, quadratic_moments)
    weights = {
        name: f"IF(above, {above[name].weight}, {below[name].weight})" for name in above
    }
    variances = points_with_variance.selectExpr(
        *[
            f"sum(noise * pow({weight}, 2)) AS {method}"
            for method, weight in weights.items()
        ]
    ).first()
    conventional, robust = (
        _normal_inference(
            method, above[method].value - below[method].value, variances[method]
        )
        for method in above
    )
    return conventional, robust


def inference_table(points: DataFrame, h: float = 5, b: float = 10) -> DataFrame:
    """Return the result of ``infer_jump`` as a DataFrame with one row per method."""
    schema = ", ".join(
        ["method string", *[f"{name} double" for name in Inference._fields[1:]]]
    )
    return create_literal_df(points.sparkSession, infer_jump(points, h, b), schema)


class _LimitEstimate(NamedTuple):
    """A one-sided limit estimate at the cutoff, and the SQL for each observation's weight in it."""

    value: float
    weight: str


def _estimate_limits(line: Moments, parabola: Moments) -> dict[str, _LimitEstimate]:
    conventional = _LimitEstimate(
        line.coefficient(1, 0), _weight_sql(line, line.inverse_gram(1)[0])
    )
    bias_per_curvature = line.leakage(1, 0) * line.bandwidth**2
    bias_weights = (
        bias_per_curvature * parabola.inverse_gram(2)[2] / parabola.bandwidth**2
    )
    bias_corrected = _LimitEstimate(
        conventional.value - bias_per_curvature * parabola.coefficient(2, 2),
        f"{conventional.weight} - {_weight_sql(parabola, bias_weights)}",
    )
    return {"conventional": conventional, "robust": bias_corrected}


def _weight_sql(moments: Moments, coefficients: np.ndarray) -> str:
    u = f"x / {sql_double(moments.bandwidth)}"
    terms = " + ".join(
        f"{sql_double(coefficient)} * pow({u}, {k})"
        for k, coefficient in enumerate(coefficients)
    )
    return f"greatest(1 - abs({u}), 0) * ({terms})"


def _normal_inference(method: str, estimate: float, variance: float) -> Inference:
    std_error = math.sqrt(variance)
    z_value = estimate / std_error if std_error else None
    p_value = (
        round(normal_two_sided_p_value(z_value), P_VALUE_DECIMALS)
        if std_error
        else None
    )
    margin = normal_critical_value(CONFIDENCE_LEVEL) * std_error
    return Inference(
        method,
        estimate,
        std_error,
        z_value,
        p_value,
        estimate - margin,
        estimate + margin,
    )


def _fit_local_linear(weighted_points: DataFrame, key: str) -> DataFrame:
    """Fit a line with weights ``w`` per key and side; null with fewer than two distinct x values."""
    sum_terms = {"s0": "1", "s1": "x", "s2": "x * x", "t0": "y", "t1": "x * y"}
    return (
        weighted_points.groupBy(key, F.expr("x >= 0 AS above"))
        .agg(
            F.expr("sum(n) AS observations"),
            F.expr("min(x) < max(x) AS has_slope"),
            *[
                F.expr(f"sum(n * w * {term}) AS {name}")
                for name, term in sum_terms.items()
            ],
        )
        .selectExpr(
            "*",
            "IF(has_slope, nullif(s0 * s2 - s1 * s1, 0), NULL) AS determinant",
            "(s2 * t0 - s1 * t1) / determinant AS intercept",
            "(s0 * t1 - s1 * t0) / determinant AS slope",
        )
    )


def _left_value_sql(column: str) -> str:
    return f"max({column}) FILTER (WHERE NOT above)"


def _right_value_sql(column: str) -> str:
    return f"max({column}) FILTER (WHERE above)"


def _side_count_columns() -> list[Column]:
    return [
        F.expr(f"{_left_value_sql('observations')} n_left"),
        F.expr(f"{_right_value_sql('observations')} n_right"),
    ]


def _explode_values(values: Sequence[float]) -> Column:
    return F.explode(F.lit(list(values)))


def _fill_missing_keys(
    jumps: DataFrame, key: str, values: Sequence[float]
) -> DataFrame:
    all_keys = jumps.sparkSession.range(1, numPartitions=1).select(
        _explode_values(values).alias(key)
    )
    return all_keys.join(jumps, key, "left").fillna(0, ["n_left", "n_right"])
