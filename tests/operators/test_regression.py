import math
import random

import numpy as np
import pytest

from tests.support import assert_rows
from tetralens.functions.distributions import (
    omnibus_statistic,
    t_critical_value,
    t_two_sided_p_value,
)
from tetralens.operators import panel
from tetralens.operators.frames import create_literal_df
from tetralens.operators.regression import fit_least_squares

SCHEMA = "position int, a double, b double, y double"
PANEL_SCHEMA = "unit bigint, period bigint, d int, y double"


@pytest.fixture(scope="module")
def design():
    rng = np.random.default_rng(0)
    x = np.column_stack([np.ones(60), rng.normal(50, 2, 60), rng.integers(0, 2, 60)])
    return x, x @ [3, 0.5, 0.1] + rng.exponential(size=60)


@pytest.fixture(scope="module")
def fit(spark, design):
    rows = [
        (position, a, b, y)
        for position, ((_, a, b), y) in enumerate(zip(*design, strict=True))
    ]
    invalid_rows = [
        (90, None, 1.0, 1.0),
        (91, 1.0, math.nan, 1.0),
        (92, 1.0, 1.0, math.inf),
    ]
    return fit_least_squares(
        create_literal_df(spark, invalid_rows + rows[::-1], SCHEMA), "y", ["a", "b"]
    )


def residuals(x, y):
    return y - x @ np.linalg.lstsq(x, y)[0]


def test_coefficients_match_numpy_reference(fit, design):
    x, y = design
    coefs = np.linalg.lstsq(x, y)[0]
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(x.T @ x)) * (residuals(x, y) ** 2).sum() / 57
    )
    p_values = [round(t_two_sided_p_value(t, 57), 6) for t in coefs / std_errors]
    ci_margin = t_critical_value(0.95, 57) * std_errors
    columns = [
        coefs,
        std_errors,
        coefs / std_errors,
        p_values,
        coefs - ci_margin,
        coefs + ci_margin,
    ]
    assert_rows(
        fit.coefficient_table(), zip(["Intercept", "a", "b"], *columns, strict=True)
    )


def test_fit_summary_matches_numpy_reference(fit, design):
    x, y = design
    resid = residuals(x, y)
    summary = fit.fit_summary().first()
    r_squared = np.corrcoef(y, y - resid)[0, 1] ** 2
    log_likelihood = np.sum(
        -np.log(2 * np.pi * resid.var()) / 2 - resid**2 / (2 * resid.var())
    )
    assert summary.n_obs == 60
    assert summary.r_squared == pytest.approx(r_squared)
    assert summary.adj_r_squared == pytest.approx(1 - resid.var(ddof=3) / y.var(ddof=1))
    assert summary.f_value == pytest.approx(r_squared / 2 / ((1 - r_squared) / 57))
    assert summary.f_p_value == round((1 - r_squared) ** (57 / 2), 6)
    assert summary.log_likelihood == pytest.approx(log_likelihood)
    assert summary.aic == pytest.approx(6 - 2 * log_likelihood)
    assert summary.bic == pytest.approx(3 * np.log(60) - 2 * log_likelihood)


def test_residual_diagnostics_match_numpy_reference(fit, design):
    resid = residuals(*design)
    actual = fit.residual_diagnostics(["position"]).first()
    skewness, kurtosis = (np.mean((resid / resid.std()) ** power) for power in (3, 4))
    assert (actual.skewness, actual.kurtosis) == pytest.approx((skewness, kurtosis))
    assert actual.jarque_bera == pytest.approx(
        10 * skewness**2 + 2.5 * (kurtosis - 3) ** 2
    )
    assert actual.omnibus == pytest.approx(omnibus_statistic(60, skewness, kurtosis))
    assert actual.omnibus_p == pytest.approx(math.exp(-actual.omnibus / 2))
    assert actual.durbin_watson == pytest.approx(
        (np.diff(resid) ** 2).sum() / (resid**2).sum()
    )
    assert actual.condition_number == pytest.approx(np.linalg.cond(design[0]))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(i, i, i * i, i % 2) for i in range(3)],
        [(i, i, 1, i % 2) for i in range(9)],
        [(i, i, 0.3 * i + 1, i % 2) for i in range(9)],
    ],
    ids=["empty", "no spare rows", "constant", "collinear"],
)
def test_unidentified_model_returns_nulls(spark, rows):
    fit = fit_least_squares(create_literal_df(spark, rows, SCHEMA), "y", ["a", "b"])
    assert all(set(term[1:]) == {None} for term in fit.terms())
    assert_rows(fit.fit_summary(), [(len(rows), *[None] * 7)])
    assert_rows(fit.residual_diagnostics(["position"]), [[None] * 8])


def test_perfect_fit_returns_null_test_statistics(spark):
    rows = [(i, i, i % 3, 0.1 + 0.7 * i) for i in range(9)]
    fit = fit_least_squares(create_literal_df(spark, rows, SCHEMA), "y", ["a", "b"])
    assert_rows([fit.terms()[1]], [("a", 0.7, 0.0, None, None, 0.7, 0.7)])
    assert fit.fit_summary().first().r_squared is None


@pytest.fixture(scope="module")
def unbalanced_panel():
    """Build a panel with gaps, two groups of units with disjoint periods, and one singleton unit."""
    rng = random.Random(4)
    cells = [
        (unit, period)
        for unit in range(12)
        for period in range(4)
        if rng.random() < 0.85
    ]
    cells += [(unit, period) for unit in (20, 21, 22) for period in (50, 51)] + [
        (30, 2)
    ]
    treated = {cell: int(rng.random() < 0.2) for cell in cells}
    return [
        (*cell, d, cell[0] + cell[1] % 3 + 2 * d + rng.gauss())
        for cell, d in treated.items()
    ]


@pytest.mark.parametrize("max_direct_periods", [400, 0], ids=["direct", "iterative"])
def test_fixed_effects_match_dummy_variable_regression(
    spark, unbalanced_panel, monkeypatch, max_direct_periods
):
    monkeypatch.setattr(panel, "MAX_DIRECT_PERIODS", max_direct_periods)
    units, periods, d, y = np.array(unbalanced_panel).T
    dummies = (
        np.hstack([column[:, None] == np.unique(column) for column in (units, periods)])
        * 1.0
    )
    x = np.column_stack([d, dummies])
    d_resid = residuals(dummies, d)
    y_resid = residuals(x, y)
    clustered_se = math.hypot(
        *[(d_resid * y_resid)[units == unit].sum() for unit in set(units)]
    ) / (d_resid @ d_resid)
    result_df = panel.two_way_fixed_effects(
        create_literal_df(spark, unbalanced_panel, PANEL_SCHEMA), "y", "d"
    )
    assert_rows(
        result_df,
        [(np.linalg.lstsq(x, y)[0][0], clustered_se, len(y), len(set(units)), d.sum())],
    )


def test_treatment_collinear_with_period_effects_is_not_identified(spark):
    rows = [
        (unit, period, int(period == 2), unit * period)
        for unit in range(5)
        for period in range(4)
    ]
    df = create_literal_df(spark, rows[1:], PANEL_SCHEMA)
    assert_rows(panel.two_way_fixed_effects(df, "y", "d"), [(None, None, 19, 5, 5)])
    assert_rows(
        panel.two_way_fixed_effects(df.limit(0), "y", "d"), [(None, None, 0, 0, 0)]
    )


def test_aggregate_against_anchors_across_multiple_passes(spark):
    rows = [(unit, period, 0, unit * period) for unit in (1, 3) for period in range(50)]
    df = create_literal_df(spark, rows, PANEL_SCHEMA)
    result_df = panel.aggregate_against_anchors(df, "y", range(60), "avg(y - {anchor})")
    assert_rows(
        result_df,
        [
            (period, anchor, 2 * (period - anchor))
            for period in range(50)
            for anchor in range(50)
        ],
    )
