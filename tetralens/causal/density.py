"""McCrary (2008) density test for manipulation of the running variable at a cutoff."""

import math

import numpy as np
from pyspark.sql import DataFrame

from tetralens.functions.distributions import normal_two_sided_p_value
from tetralens.functions.numeric import is_finite
from tetralens.operators.frames import create_literal_df
from tetralens.operators.histogram import histogram

# Variance constant of a local linear density estimate at a boundary, with a triangular kernel.
_BOUNDARY_VARIANCE_FACTOR = 24 / 5

_SCHEMA = """ride_count bigint, n_left bigint, n_right bigint, density_left double,
    density_right double, log_ratio double, std_error double, z_value double, p_value double"""


def density_test(
    df: DataFrame,
    column: str,
    cutoff: float,
    bandwidth: float = 5,
    bins_per_side: int = 20,
) -> DataFrame:
    """Return one row comparing the density of finite values just below and just above a cutoff.

    Each density is extrapolated from a weighted linear fit to that side's histogram. The test
    statistics are null unless both densities are positive.
    """
    finite_df = df.where(is_finite(column))
    low = cutoff - bandwidth
    high = cutoff + bandwidth
    bins = histogram(
        finite_df.where(finite_df[column] < high), column, low, high, 2 * bins_per_side
    )
    left_counts, right_counts = np.split(
        np.array([row["count"] for row in sorted(bins.collect())]), 2
    )
    n = finite_df.count()
    densities = [None] * 2
    test_stats = [None] * 4
    if n:
        area = n * bandwidth / bins_per_side
        densities = [
            _extrapolate_to_boundary(counts) / area
            for counts in (left_counts[::-1], right_counts)
        ]
    if n and min(densities) > 0:
        log_ratio = math.log(densities[1] / densities[0])
        std_error = math.sqrt(
            _BOUNDARY_VARIANCE_FACTOR
            / (n * bandwidth)
            * (1 / densities[0] + 1 / densities[1])
        )
        test_stats = [
            log_ratio,
            std_error,
            log_ratio / std_error,
            round(normal_two_sided_p_value(log_ratio / std_error), 6),
        ]
    row = (n, left_counts.sum(), right_counts.sum(), *densities, *test_stats)
    return create_literal_df(df.sparkSession, [row], _SCHEMA)


def _extrapolate_to_boundary(counts: np.ndarray) -> float:
    distances = (np.arange(len(counts)) + 0.5) / len(counts)
    return float(np.polyfit(distances, counts, 1, w=np.sqrt(1 - distances))[1])
