"""Regression discontinuity job that estimates and charts the jump in tipping at a fare cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.causal import tips
from tetralens.causal.bandwidth import select_bandwidths
from tetralens.causal.discontinuity import infer_jump
from tetralens.causal.local_polynomial import as_points, with_residual_variance
from tetralens.causal.schema import RIDE_COLUMNS
from tetralens.operators.frames import create_literal_df
from tetralens.session import run_concurrently
from tetralens.sources.csv_files import read_typed
from tetralens.sources.tables import ResultFolder

_ESTIMATE_SCHEMA = """n_left bigint, n_right bigint, h double, b double, n_effective bigint,
    estimate double, std_error double,
    robust_p_value double, robust_ci_low double, robust_ci_high double"""


def run_tip_study(
    spark: SparkSession, rides_csv: str, output: str, cutoff: float = tips.CUTOFF
) -> DataFrame:
    """Estimate the discontinuity in tip share with data-driven bandwidths, and return one row.

    Writes ``margin_means``, ``binned_points``, ``side_trends``, ``fare_histogram`` (to check for
    fare manipulation), ``rejected_rows`` (malformed input) and the returned ``estimate``. If
    either side of the cutoff has too few distinct fares, only the point counts are reported.
    """
    results = ResultFolder(spark, output)
    rides, rejects = read_typed(spark, rides_csv, RIDE_COLUMNS)
    means = results.write("margin_means", tips.margin_means(rides, cutoff))
    binned = tips.binned_points(means)
    chart_tables = {
        "binned_points": binned,
        "side_trends": tips.side_trends(binned),
        "fare_histogram": tips.fare_histogram(rides, cutoff),
    }
    points = as_points(means, "margin", "tip_pct")
    tasks = [
        lambda: results.write("estimate", _estimate_discontinuity(points)),
        lambda: results.write_all(chart_tables | {"rejected_rows": rejects}),
    ]
    return run_concurrently(spark, tasks)[0]


def _estimate_discontinuity(points: DataFrame) -> DataFrame:
    bandwidths = select_bandwidths(with_residual_variance(points))
    row = (*bandwidths, *[None] * 6)
    if bandwidths.h is not None:
        conventional, robust = infer_jump(points, bandwidths.h, bandwidths.b)
        n_effective = points.where(F.abs("x") < bandwidths.h).count()
        robust_stats = (robust.p_value, robust.ci_low, robust.ci_high)
        row = (
            *bandwidths,
            n_effective,
            conventional.estimate,
            conventional.std_error,
            *robust_stats,
        )
    return create_literal_df(points.sparkSession, [row], _ESTIMATE_SCHEMA)
