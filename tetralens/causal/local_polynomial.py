"""Local polynomial regression on each side of a cutoff at 0, with a triangular kernel.

The input is a DataFrame of *points* with columns ``x``, ``n`` (observation count at that x), ``y``
(their mean outcome) and ``ss`` (their sum of squared deviations from that mean). A frequent value
of ``x`` therefore takes only one row. Spark aggregates the points into a few weighted power sums,
from which every fit is derived.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_double
from tetralens.operators.ordering import (
    with_offset_values,
    with_row_numbers,
    with_running_sums,
)
from tetralens.sources.scratch import materialize

NUM_NEIGHBOURS = 3
TIE_TOLERANCE = 1e-9

# Above this condition number, coefficients are accurate to fewer than about three digits.
_MAX_CONDITION_NUMBER = 1e13


def aggregate_points(observations: DataFrame, x: str, y: str) -> DataFrame:
    """Aggregate observations into one point per ``x``; each still contributes to every fit."""
    return observations.groupBy(F.col(x).alias("x")).agg(
        F.count(y).alias("n"), F.avg(y).alias("y"), F.regr_sxx(y, y).alias("ss")
    )


def as_points(observations: DataFrame, x: str, y: str) -> DataFrame:
    """Convert observations to points without a shuffle; ``x`` values must already be distinct."""
    return observations.selectExpr(f"{x} AS x", "1L AS n", f"{y} AS y", "0D AS ss")


def with_residual_variance(points: DataFrame) -> DataFrame:
    """Materialize the points, adding ``above`` (x >= 0), ``place`` and ``noise`` columns.

    ``place`` is the 1-based row number within each side. ``noise`` is the residual variance
    estimate J / (J + 1) * (y - m)^2 summed over a point's observations, where m is the mean of the
    J nearest neighbours on the same side: three, plus any tied with the third (Abadie and Imbens
    2006).
    """
    with_side = points.withColumn("above", F.col("x") >= 0)
    numbered = with_row_numbers(with_side, ["x", "y"], "place", by=["above"])
    neighbourhoods = materialize(_with_neighbourhoods(numbered))
    if not neighbourhoods.where("cut_short").isEmpty():
        neighbourhoods = materialize(
            neighbourhoods.where("NOT cut_short").unionByName(
                _recompute_truncated_neighbourhoods(neighbourhoods)
            )
        )
    variance_expr = (
        "try_divide(size, size - 1) * (ss + n * pow(try_divide(gap, size), 2)) AS noise"
    )
    return neighbourhoods.selectExpr(*numbered.columns, variance_expr)


@dataclass(frozen=True)
class Moments:
    """The weighted power sums of u = x / bandwidth on one side of the cutoff."""

    bandwidth: float
    points: int
    design: np.ndarray
    response: np.ndarray
    noise: np.ndarray

    def is_singular(self, order: int) -> bool:
        """Return whether the Gram matrix for a fit of the given order is numerically singular."""
        gram = _hankel(self.design, order)
        norms = np.sqrt(np.diag(gram))
        return (
            not norms.all()
            or np.linalg.cond(gram / norms / norms[:, None]) > _MAX_CONDITION_NUMBER
        )

    def inverse_gram(self, order: int) -> np.ndarray:
        """Return the pseudo-inverse of the Gram matrix for a fit of the given order.

        Row k is the polynomial in u that, times the kernel, gives the weight of y in coefficient k.
        """
        gram = _hankel(self.design, order)
        # Rescale first: extreme outliers push the other points towards u = 0, so the power sums
        # differ greatly in magnitude.
        scale = np.outer(np.diag(gram) ** -0.5, np.diag(gram) ** -0.5)
        return scale * np.linalg.pinv(scale * gram, hermitian=True)

    def coefficient(self, order: int, power: int) -> float:
        """Return the coefficient of x**power in the fit of the given order."""
        weights = self.inverse_gram(order)[power]
        return float(weights @ self.response[: order + 1]) / self.bandwidth**power

    def variance(self, order: int, power: int) -> float:
        """Return the variance of the coefficient of x**power in the fit of the given order."""
        weights = self.inverse_gram(order)[power] / self.bandwidth**power
        return max(float(weights @ _hankel(self.noise, order) @ weights), 0.0)

    def leakage(self, order: int, power: int) -> float:
        """Return the bias in the coefficient of u**power per unit of an omitted u**(order + 1)."""
        return float(
            self.inverse_gram(order)[power] @ self.design[order + 1 : 2 * order + 2]
        )


def side_moments(
    points: DataFrame, bandwidths: Sequence[tuple[float, float]], order: int
) -> list[tuple[Moments, Moments]]:
    """Compute the moments on both sides for each (left, right) bandwidth pair in one pass."""

    def power_sums_sql(term: str, max_power: int) -> str:
        return f"array({', '.join(f'sum({term} * pow(u, {k}))' for k in range(max_power + 1))})"

    bandwidths_sql = ", ".join(
        f"IF(above, {sql_double(right)}, {sql_double(left)})"
        for left, right in bandwidths
    )
    rows = (
        points.selectExpr(
            "*", f"posexplode(array({bandwidths_sql})) AS (fit, bandwidth)"
        )
        .where("abs(x) < bandwidth")
        .selectExpr("*", "x / bandwidth AS u", "1 - abs(u) AS w")
        .groupBy("fit", "above")
        .agg(
            F.count("*"),
            F.expr(power_sums_sql("n * w", 2 * order + 1)),
            F.expr(power_sums_sql("n * w * y", order)),
            F.expr(power_sums_sql("w * w * noise", 2 * order)),
        )
        .collect()
    )
    sums_by_fit_and_side = {(fit, above): sums for fit, above, *sums in rows}

    def build_moments(fit: int, above: bool) -> Moments:
        point_count, *sums = sums_by_fit_and_side.get((fit, above), (0, [], [], []))
        return Moments(
            bandwidths[fit][above],
            point_count,
            *[np.array(s, dtype=float) for s in sums],
        )

    return [
        (build_moments(fit, False), build_moments(fit, True))
        for fit in range(len(bandwidths))
    ]


def _hankel(sums: np.ndarray, order: int) -> np.ndarray:
    return sums[np.add.outer(np.arange(order + 1), np.arange(order + 1))]


def _with_neighbourhoods(numbered: DataFrame) -> DataFrame:
    """Add each point's nearest-neighbour ``radius`` and aggregates over that neighbourhood.

    ``size`` is the observation count and ``gap`` is the sum of differences in y from the point.
    Only a fixed window of adjacent points is scanned; ``cut_short`` flags rows whose ties may
    extend beyond it.
    """
    centre = NUM_NEIGHBOURS + 1
    positions = range(2 * centre + 1)

    def candidate_radius_sql(first: int, last: int) -> str:
        count_sql = " + ".join(f"n_{pos}" for pos in range(first, last + 1))
        return (
            f"IF({count_sql} > {NUM_NEIGHBOURS}, greatest(dx_{first}, dx_{last}), NULL)"
        )

    def sum_within_radius_sql(name: str) -> str:
        return " + ".join(
            f"IF(dx_{pos} <= radius, {name}_{pos}, 0)" for pos in positions
        )

    offsets = {f"near_{pos}": pos - centre for pos in positions}
    templates = {
        "dx": "abs({0}.x - x)",
        "n": "double({0}.n)",
        "gap": "{0}.n * ({0}.y - y)",
    }
    neighbour_exprs = [
        f"{template.format(f'near_{pos}')} AS {name}_{pos}"
        for pos in positions
        for name, template in templates.items()
    ]
    candidate_radii = [
        candidate_radius_sql(first, last)
        for first in range(centre - NUM_NEIGHBOURS, centre + 1)
        for last in range(centre, first + NUM_NEIGHBOURS + 1)
    ]
    return (
        with_offset_values(
            numbered, "place", F.struct("x", "n", "y"), offsets, by=["above"]
        )
        .selectExpr(*numbered.columns, *neighbour_exprs)
        .selectExpr(
            "*",
            f"least({', '.join(candidate_radii)}) + {sql_double(TIE_TOLERANCE)} AS radius",
        )
        .selectExpr(
            *numbered.columns,
            "radius",
            f"{sum_within_radius_sql('n')} AS size",
            f"{sum_within_radius_sql('gap')} AS gap",
            f"(least(dx_{positions[0]}, dx_{positions[-1]}) <= radius) IS TRUE AS cut_short",
        )
    )


def _recompute_truncated_neighbourhoods(neighbourhoods: DataFrame) -> DataFrame:
    """Recompute ``size`` and ``gap`` for ``cut_short`` rows from running sums at x +/- radius."""
    truncated = neighbourhoods.where("cut_short").drop("size", "gap")
    endpoints = truncated.selectExpr(
        "above",
        "place",
        "stack(2, x - radius, -1, x + radius, 1) AS (x, edge)",
        "0L n",
        "0D total",
    )
    point_totals = neighbourhoods.selectExpr(
        "above", "place", "x", "0 AS edge", "n", "n * y AS total"
    )
    range_sums = (
        with_running_sums(
            point_totals.union(endpoints),
            ["x", "edge", "place"],
            ["n", "total"],
            by=["above"],
        )
        .where("edge != 0")
        .groupBy("above", "place")
        .agg(
            F.expr("sum(edge * running_n) AS size"),
            F.expr("sum(edge * running_total) AS total"),
        )
    )
    recomputed = truncated.join(range_sums, ["above", "place"])
    return recomputed.withColumn("gap", F.expr("total - size * y")).drop("total")
