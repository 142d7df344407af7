"""Estimator inputs and chart data for the regression discontinuity in tips at a fare cutoff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.numeric import floor_to_bin, is_finite, standard_error
from tetralens.operators.frames import create_literal_df
from tetralens.operators.histogram import histogram

CUTOFF = 15.0


def tip_shares(rides_df: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Return ``fare, margin, tip_pct`` for rides with a finite tip and a finite, nonzero fare.

    ``margin`` is the fare minus the cutoff, and ``tip_pct`` is the tip as a fraction of the fare.
    """
    fare = F.col("fare")
    return rides_df.where(is_finite("tip") & is_finite(fare) & (fare != 0)).select(
        fare,
        (fare - cutoff).alias("margin"),
        F.try_divide("tip", fare).alias("tip_pct"),
    )


def margin_means(rides_df: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Aggregate rides to one row per distinct fare, with its ride count and mean tip share."""
    return (
        tip_shares(rides_df, cutoff)
        .groupBy("fare", "margin")
        .agg(F.count("*").alias("ride_count"), F.avg("tip_pct").alias("tip_pct"))
    )


def bin_near_cutoff(
    shares_df: DataFrame, bin_size: float = 1, limit: float = 10
) -> DataFrame:
    """Add ``margin_r``, the margin floored to its bin, and keep bins with |margin_r| < limit."""
    binned_df = shares_df.withColumn("margin_r", floor_to_bin("margin", bin_size))
    return binned_df.where((F.col("margin_r") > -limit) & (F.col("margin_r") < limit))


def binned_points(df: DataFrame, bin_size: float = 1, limit: float = 10) -> DataFrame:
    """Label the per-fare means near the cutoff with their bin, without re-aggregating."""
    return bin_near_cutoff(df, bin_size, limit).select(
        "fare", "margin", "margin_r", "tip_pct"
    )


def bin_means(rides_df: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Return the ride-level mean tip share and its standard error per bin. Supports streaming."""
    return (
        bin_near_cutoff(tip_shares(rides_df, cutoff))
        .groupBy("margin_r")
        .agg(
            F.count("*").alias("ride_count"),
            F.avg("tip_pct").alias("tip_pct"),
            standard_error("tip_pct").alias("std_error"),
        )
    )


def bin_quartiles(
    rides_df: DataFrame, cutoff: float = CUTOFF, accuracy: int = 1_000
) -> DataFrame:
    """Return approximate tip share quartiles per bin, with a rank error of 1 / ``accuracy``."""
    quartiles = F.percentile_approx("tip_pct", [0.25, 0.5, 0.75], accuracy)
    return (
        bin_near_cutoff(tip_shares(rides_df, cutoff))
        .groupBy("margin_r")
        .agg(F.count("*").alias("ride_count"), quartiles.alias("q"))
        .selectExpr(
            "margin_r", "ride_count", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75"
        )
    )


def side_trends(binned_df: DataFrame) -> DataFrame:
    """Fit unweighted regressions of tip share on bin, ``below`` and ``above`` the cutoff."""
    trends_df = binned_df.groupBy(
        F.expr("IF(margin_r < 0, 'below', 'above') AS side")
    ).agg(
        F.count("*").alias("point_count"),
        F.regr_slope("tip_pct", "margin_r").alias("slope"),
        F.regr_intercept("tip_pct", "margin_r").alias("intercept"),
    )
    sides_df = create_literal_df(
        binned_df.sparkSession, [("below",), ("above",)], "side string"
    )
    return sides_df.join(trends_df, "side", "left").fillna(0, "point_count")


def fare_histogram(
    rides_df: DataFrame,
    cutoff: float = CUTOFF,
    low: float = -15,
    high: float = 30,
    bins: int = 61,
) -> DataFrame:
    """Count rides by margin, regardless of tip. Bunching near the cutoff suggests manipulation."""
    margins_df = rides_df.select((F.col("fare") - cutoff).alias("margin"))
    return histogram(margins_df, "margin", low, high, bins).withColumnRenamed(
        "count", "ride_count"
    )
