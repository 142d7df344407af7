"""Causal inference queries over a directory containing the ``hotel_spend`` and ``tips`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tetralens.causal import all_markets, discontinuity, tips
from tetralens.causal.bandwidth import select_bandwidths
from tetralens.causal.density import density_test
from tetralens.causal.local_polynomial import (
    aggregate_points,
    as_points,
    with_residual_variance,
)
from tetralens.causal.market_pair import PANEL_ORDER, MarketPair, pair_markets
from tetralens.causal.schema import RIDE_COLUMNS, SPEND_COLUMNS
from tetralens.operators.frames import create_literal_df
from tetralens.sources.scratch import materialize
from tetralens.sources.tables import read_table


def did_two_by_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the concert effect with a 2x2 DiD on the event week and the prior week."""
    return _read_market_pair(spark, data_dir).two_by_two()


def did_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log spend on concert week, concert market and their interaction."""
    return _read_market_pair(spark, data_dir).regression().coefficient_table()


def did_lasting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the DiD regression with every week from the concert onward as the post period."""
    return (
        _read_market_pair(spark, data_dir).regression(lasting=True).coefficient_table()
    )


def did_parallel_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the two markets had parallel trends before the concert."""
    return _read_market_pair(spark, data_dir).trend_gap_regression().coefficient_table()


def did_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the DiD regression."""
    return _read_market_pair(spark, data_dir).regression().fit_summary()


def did_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostics for the DiD regression's residuals and design matrix."""
    return (
        _read_market_pair(spark, data_dir)
        .regression()
        .residual_diagnostics(PANEL_ORDER)
    )


def did_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly log spend of the concert and control markets."""
    return _read_market_pair(spark, data_dir).trends()


def did_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-market DiD estimate for every concert market."""
    return all_markets.estimates_by_market(_read_spend(spark, data_dir))


def did_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the concert effect by week relative to the event, across all markets."""
    return all_markets.event_study(_read_spend(spark, data_dir))


def did_placebo_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the concert estimate with placebo estimates from markets without a concert."""
    return all_markets.placebo_estimates(_read_spend(spark, data_dir))


def did_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a pooled concert effect on the full panel, with market and week fixed effects."""
    return all_markets.fixed_effects_estimate(_read_spend(spark, data_dir))


def rd_margin_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip share at each distance from the cutoff."""
    return tips.margin_means(_read_rides(spark, data_dir))


def rd_optimal_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the MSE-optimal main and bias bandwidths for the discontinuity estimate."""
    result = select_bandwidths(with_residual_variance(_mean_points(spark, data_dir)))
    return create_literal_df(
        spark, [result], "n_left bigint, n_right bigint, h double, b double"
    )


def rd_jump_by_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the discontinuity in tip share at five bandwidths."""
    return discontinuity.jump_by_bandwidth(_mean_points(spark, data_dir))


def rd_robust_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run conventional and robust RD inference with one observation per distinct fare."""
    return discontinuity.inference_table(_mean_points(spark, data_dir))


def rd_ride_level_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run RD inference with one observation per ride, which gives rare fares less weight."""
    shares_df = tips.tip_shares(_read_rides(spark, data_dir))
    return discontinuity.inference_table(
        aggregate_points(shares_df, "margin", "tip_pct")
    )


def rd_cutoff_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ride-level discontinuity at the true cutoff and at placebo cutoffs."""
    shares_df = tips.tip_shares(_read_rides(spark, data_dir))
    return discontinuity.jump_by_cutoff(
        materialize(aggregate_points(shares_df, "fare", "tip_pct"))
    )


def rd_binned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-margin means near the cutoff, labelled with one-dollar bins."""
    return tips.binned_points(rd_margin_means(spark, data_dir))


def rd_bin_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip share and its standard error for each one-dollar bin."""
    return tips.bin_means(_read_rides(spark, data_dir))


def rd_side_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend on each side of the cutoff."""
    return tips.side_trends(rd_binned_points(spark, data_dir))


def rd_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by distance from the cutoff."""
    return tips.fare_histogram(_read_rides(spark, data_dir))


def rd_density_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a discontinuity in the fare density at the cutoff."""
    return density_test(_read_rides(spark, data_dir), "fare", tips.CUTOFF)


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of tip share for each one-dollar bin."""
    return tips.bin_quartiles(_read_rides(spark, data_dir))


def _read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hotel_spend", SPEND_COLUMNS)


def _read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tips", RIDE_COLUMNS)


def _read_market_pair(spark: SparkSession, data_dir: str) -> MarketPair:
    return pair_markets(_read_spend(spark, data_dir))


def _mean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_points(rd_margin_means(spark, data_dir), "margin", "tip_pct")
