import math

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows, open_duckdb
from tetralens.causal import discontinuity, queries, tips
from tetralens.causal.bandwidth import select_bandwidths
from tetralens.causal.density import density_test
from tetralens.causal.local_polynomial import aggregate_points, with_residual_variance
from tetralens.definitions import load_sql_definition
from tetralens.operators.frames import create_literal_df


def points(spark, x, y):
    return aggregate_points(
        create_literal_df(spark, zip(x, y, strict=True), "x double, y double"), "x", "y"
    )


def noisy_step_function(x):
    noise = np.random.default_rng(1).normal(0, 0.1, len(x))
    return 0.02 * x**2 * np.sign(x) + 0.5 * (x >= 0) + noise


def nearest_neighbour_variances(x, y):
    variances = np.zeros(len(x))
    for i in range(len(x)):
        distance = np.where((x >= 0) == (x[i] >= 0), abs(x - x[i]), np.inf)
        distance[i] = np.inf
        neighbours = y[distance <= np.sort(distance)[2] + 1e-9]
        variances[i] = (
            len(neighbours) / (len(neighbours) + 1) * (y[i] - neighbours.mean()) ** 2
        )
    return variances


def fit_weights(x, side, bandwidth, order):
    """Return W such that ``W[k] @ y`` is the x**k coefficient of the one-sided weighted fit."""
    sqrt_kernel = np.sqrt(np.maximum(0, 1 - abs(x) / bandwidth)) * side
    powers = np.vander(x, order + 1, increasing=True)
    return np.linalg.pinv(powers * sqrt_kernel[:, None]) * sqrt_kernel


def reference_inference(x, y, h, b):
    x, y = x[abs(x) < max(h, b)], y[abs(x) < max(h, b)]
    conventional = robust = 0
    for sign, side in ((-1, x < 0), (1, x >= 0)):
        intercept = fit_weights(x, side, h, 1)[0]
        conventional = conventional + sign * intercept
        robust = robust + sign * (
            intercept - intercept @ x**2 * fit_weights(x, side, b, 2)[2]
        )
    variances = nearest_neighbour_variances(x, y)
    methods = {"conventional": conventional, "robust": robust}
    return [(name, w @ y, math.sqrt(w**2 @ variances)) for name, w in methods.items()]


def reference_bandwidths(x, y):
    quartiles = np.quantile(x, [0.25, 0.75], method="averaged_inverted_cdf")
    pilot = 2.576 * min(x.std(ddof=1), np.ptp(quartiles) / 1.349) * len(x) ** -0.2
    variances = nearest_neighbour_variances(x, y)
    bias_widths = (-x.min(), x.max())
    bandwidths = []
    for order, power, regularisation in ((3, 3, 0), (2, 2, 3), (1, 0, 3)):
        variance = bias = penalty = 0
        for sign, side, width in zip(
            (-1, 1), (x < 0, x >= 0), bias_widths, strict=True
        ):
            weights = fit_weights(x, side, pilot, order)[power]
            bias_constant = weights @ x ** (order + 1) / pilot ** (order + 1 - power)
            bias_weights = bias_constant * fit_weights(x, side, width, order + 1)[-1]
            variance += (
                (2 * power + 1) * pilot ** (2 * power + 1) * (weights**2 @ variances)
            )
            bias += sign * (bias_weights @ y)
            penalty += regularisation * (bias_weights**2 @ variances)
        ratio = variance / (2 * (order + 1 - power) * (bias**2 + penalty))
        bandwidths.append(min(ratio ** (1 / (2 * order + 3)), abs(x).max()))
        bias_widths = (bandwidths[-1], bandwidths[-1])
    return bandwidths[2], bandwidths[1]


GRID = np.arange(-120, 120) / 10


@pytest.mark.parametrize(
    ("x", "h", "b"),
    [
        (GRID, 5, 10),
        (np.random.default_rng(2).choice(GRID, 500), 6, 4),
        (np.concatenate([GRID, 1 + np.arange(1, 12) * 1e-12]), 5, 10),
    ],
    ids=["tied distances", "repeated values", "a cluster within the tolerance"],
)
def test_inference_matches_numpy_reference(spark, x, h, b):
    actual = discontinuity.infer_jump(points(spark, x, noisy_step_function(x)), h, b)
    assert_rows(
        [row[:3] for row in actual],
        reference_inference(x, noisy_step_function(x), h, b),
    )
    robust = actual[1]
    assert robust.ci_low < 0.5 < robust.ci_high
    assert robust.ci_high - robust.estimate == pytest.approx(
        1.959964 * robust.std_error
    )


@pytest.mark.parametrize("each_ride", [False, True])
def test_inference_on_rides_table_matches_numpy_reference(spark, data_dir, each_ride):
    rides = f"({load_sql_definition('causal/usable_rides')})"
    sql = (
        f"SELECT margin, y FROM {rides}"
        if each_ride
        else f"SELECT margin, avg(y) FROM {rides}"
    )
    x, y = np.transpose(
        open_duckdb(data_dir).sql(sql + " GROUP BY 1" * (not each_ride)).fetchall()
    )
    report = (
        queries.rd_ride_level_inference if each_ride else queries.rd_robust_inference
    )
    actual = report(spark, data_dir)
    assert (
        actual.columns
        == "method estimate std_error z_value p_value ci_low ci_high".split()
    )
    assert_rows(actual.select(actual.columns[:3]), reference_inference(x, y, 5, 10))


def test_density_test_matches_sql_definition(spark, data_dir):
    actual = queries.rd_density_test(spark, data_dir)
    assert_matches_sql(
        actual.drop("p_value"), load_sql_definition("causal/fare_density"), data_dir
    )
    assert actual.first().p_value == round(
        math.erfc(abs(actual.first().z_value) / 2**0.5), 6
    )


def test_density_test_detects_bunching_and_requires_both_sides(spark):
    def run_density_test(fares):
        rides = create_literal_df(spark, [(fare,) for fare in fares], "fare double")
        return density_test(rides, "fare", 15).first()

    below = np.arange(10, 15, 0.25).tolist()
    above = np.arange(15, 20, 0.25).tolist()
    bunched = run_density_test(
        [*below * 50, *above * 100, 20.0, None, math.nan, math.inf]
    )
    assert bunched[:3] == (3_001, 1_000, 2_000) and bunched.p_value == 0
    assert bunched.log_ratio == pytest.approx(math.log(2))
    assert_rows([run_density_test(above)], [(20, 0, 20, 0.0, 0.2, *[None] * 4)])
    assert run_density_test([]) == (0, 0, 0, *[None] * 6)


def test_inference_requires_four_points_per_side(spark):
    x = np.array([-9, -5, -3, -2, -1, 0, 1, 2, 3.0])
    for values in (x, x[5:], x[:0]):
        table = discontinuity.inference_table(points(spark, values, values))
        assert_rows(
            table, [(method, *[None] * 6) for method in ("conventional", "robust")]
        )


def test_bandwidths_match_numpy_reference_and_are_invariant_to_outcome_scale(spark):
    x = np.random.default_rng(3).uniform(-10, 20, 800)
    actual, scaled = (
        select_bandwidths(
            with_residual_variance(points(spark, x, k * noisy_step_function(x)))
        )
        for k in (1, 2)
    )
    assert (actual.h, actual.b) == pytest.approx(
        reference_bandwidths(x, noisy_step_function(x)), rel=1e-4
    )
    assert scaled == actual


def test_bandwidth_selection_includes_points_far_from_cutoff(spark):
    x = np.append(
        np.random.default_rng(4).uniform(-0.01, 0.01, 300), [12, 14, 16, 19, 22, 25]
    )
    y = noisy_step_function(x) + 5e3 * x**2 * (x < 0) + 1e5 * np.cos(x) * (x > 1)
    actual = select_bandwidths(with_residual_variance(points(spark, x, y)))
    assert (actual.h, actual.b) == pytest.approx(reference_bandwidths(x, y), rel=1e-4)


@pytest.mark.parametrize(
    "outcome", [np.zeros_like, np.sin], ids=["constant", "varying"]
)
def test_bandwidths_stay_bounded_with_extreme_outlier(spark, outcome):
    x = np.append(GRID, 1e200)
    actual = select_bandwidths(with_residual_variance(points(spark, x, outcome(x))))
    assert 0.6 <= actual.h <= 1e200 and 0.6 <= actual.b <= 1e200


def test_bandwidths_are_none_with_too_few_points(spark):
    five_below_cutoff = with_residual_variance(points(spark, GRID[115:], GRID[115:]))
    assert select_bandwidths(five_below_cutoff) == (5, 120, None, None)


def test_linear_fit_requires_two_distinct_points_per_side(spark):
    sparse = points(spark, [-1.5, -0.5, -0.5, 0.0, 0.5], [1.0, 2.0, 2.0, 7.0, 8.0])
    expected = [(1, 2, 2, None, 7.0, None), (2, 3, 2, 2.5, 7.0, 4.5)]
    assert_rows(discontinuity.jump_by_bandwidth(sparse, [1, 2]), expected)
    expected = [(0, 3, 2, 4.5, 0.0), (1, 5, 0, None, None), (50, 0, 0, None, None)]
    assert_rows(discontinuity.jump_by_cutoff(sparse, [0, 1, 50]), expected)


def test_invalid_rides_are_dropped_and_fare_range_aligns_with_bins(spark):
    fares = [5.5, 6.0, 14.5, 15.0, 24.9, 25.0, -1e300, 1e300, 0.0, None, math.inf]
    rides = [(fare, 0.0) for fare in fares] + [
        (15.0, 6.0),
        (15.0, math.nan),
        (15.0, None),
    ]
    means = tips.margin_means(
        create_literal_df(spark, rides, "fare double, tip double")
    )
    binned = tips.binned_points(means)
    assert means.count() == 8
    assert_rows(
        binned.drop("margin"),
        [(6.0, -9, 0.0), (14.5, -1, 0.0), (15.0, 0, 0.2), (24.9, 9, 0.0)],
    )
    single_point_trends = tips.side_trends(binned.where("fare = 15"))
    assert_rows(
        single_point_trends, [("below", 0, None, None), ("above", 1, None, None)]
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    sorted_shares = open_duckdb(sf_dir).sql(f"""
        SELECT floor(margin), list(y ORDER BY y)
        FROM ({load_sql_definition("causal/usable_rides")}) GROUP BY 1""")
    shares = dict(sorted_shares.fetchall())
    actual = queries.approx_tip_quantiles(spark, sf_dir).collect()
    assert sorted(row.margin_r for row in actual) == list(range(-9, 10))
    for margin, count, *quartiles in actual:
        assert count == len(shares[margin])
        for q, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            low, high = np.quantile(shares[margin], [q - 0.01, q + 0.01])
            assert low <= value <= high
