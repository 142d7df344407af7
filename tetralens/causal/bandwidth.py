"""MSE-optimal bandwidth selection for local linear regression discontinuity estimates.

Implements the plug-in rule of Calonico, Cattaneo, Farrell and Titiunik (2017). The bias of a linear
fit depends on the second derivative, whose bias in turn depends on the third, so three bandwidths
are selected in sequence, each using a bias estimated at the previous one.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.causal.local_polynomial import Moments, side_moments

# A quartic fit needs five points, and the farthest point on each side has zero kernel weight.
MIN_POINTS_PER_SIDE = 6

# The rule-of-thumb constant for a triangular kernel, and the standard normal interquartile range.
_PILOT_BANDWIDTH_FACTOR = 2.576
_NORMAL_IQR = 1.349
# Task completion order affects the last bits of a floating-point sum; this many digits are stable.
_SIGNIFICANT_DIGITS = 6


class Bandwidths(NamedTuple):
    """Point counts per side, and the main and bias bandwidths (None if there are too few points)."""

    n_left: int
    n_right: int
    h: float | None = None
    b: float | None = None


def select_bandwidths(points: DataFrame) -> Bandwidths:
    """Select bandwidths common to both sides, given the output of ``with_residual_variance``."""
    n_left, n_right, stddev, *extents = points.selectExpr(
        "count_if(NOT above)", "count_if(above)", "stddev(x)", "-min(x)", "max(x)"
    ).first()
    if min(n_left, n_right) < MIN_POINTS_PER_SIDE:
        return Bandwidths(n_left, n_right)
    interquartile_range, min_bandwidth = _iqr_and_min_bandwidth(points, n_left, n_right)

    def round_and_clamp(bandwidth: float) -> float:
        return min(
            max(float(f"{bandwidth:.{_SIGNIFICANT_DIGITS}g}"), min_bandwidth),
            max(extents),
        )

    scale = np.fmin(stddev, interquartile_range / _NORMAL_IQR)
    pilot_bandwidth = round_and_clamp(
        _PILOT_BANDWIDTH_FACTOR * scale * (n_left + n_right) ** -0.2
    )
    pilot, full_range = side_moments(
        points, [(pilot_bandwidth, pilot_bandwidth), tuple(extents)], order=4
    )
    d = round_and_clamp(
        _mse_optimal_bandwidth(pilot, full_range, order=3, power=3, regularised=False)
    )
    b = round_and_clamp(
        _mse_optimal_bandwidth(
            pilot, *side_moments(points, [(d, d)], order=3), order=2, power=2
        )
    )
    h = round_and_clamp(
        _mse_optimal_bandwidth(
            pilot, *side_moments(points, [(b, b)], order=2), order=1, power=0
        )
    )
    return Bandwidths(n_left, n_right, h, b)


def _iqr_and_min_bandwidth(
    points: DataFrame, n_left: int, n_right: int
) -> tuple[float, float]:
    """Return the IQR of x and the smallest bandwidth that covers enough points on each side."""
    n = n_left + n_right
    q1_ranks, q3_ranks = (
        (math.ceil(q * n), math.floor(q * n) + 1) for q in (0.25, 0.75)
    )
    boundary_ranks = (n_left + 1 - MIN_POINTS_PER_SIDE, n_left + MIN_POINTS_PER_SIDE)
    ranked = points.selectExpr(f"place + IF(above, {n_left}, 0) AS rank", "x")
    x_by_rank = dict(
        ranked.where(
            F.col("rank").isin(*q1_ranks, *q3_ranks, *boundary_ranks)
        ).collect()
    )
    interquartile_range = (
        sum(x_by_rank[rank] for rank in q3_ranks)
        - sum(x_by_rank[rank] for rank in q1_ranks)
    ) / 2
    return interquartile_range, max(abs(x_by_rank[rank]) for rank in boundary_ranks)


def _mse_optimal_bandwidth(
    pilot_moments: tuple[Moments, Moments],
    bias_moments: tuple[Moments, Moments],
    order: int,
    power: int,
    regularised: bool = True,
) -> float:
    """Return the bandwidth that minimises the MSE of the estimated jump in one coefficient.

    Regularisation adds a term for the variance of the bias estimate to the squared bias. Without
    it, similar curvature on both sides would make the bandwidth diverge.

    A few extreme outliers can make the wider bias fit singular and therefore uninformative. The
    affected side then falls back to its pilot fit to estimate the bias.
    """
    variance = sum(
        side.bandwidth ** (2 * power + 1) * side.variance(order, power)
        for side in pilot_moments
    )
    biases, regularisation_term = [], 0.0
    for side, bias_side in zip(pilot_moments, bias_moments, strict=True):
        bias_factor = side.leakage(order, power)
        fit = side if bias_side.is_singular(order + 1) else bias_side
        biases.append(bias_factor * fit.coefficient(order + 1, order + 1))
        if regularised:
            regularisation_term += (
                3 * bias_factor**2 * fit.variance(order + 1, order + 1)
            )
    squared_bias = (biases[1] - biases[0]) ** 2 + regularisation_term
    if not 0 < squared_bias < math.inf:
        return math.inf
    ratio = (2 * power + 1) * variance / (2 * (order + 1 - power) * squared_bias)
    return ratio ** (1 / (2 * order + 3))
