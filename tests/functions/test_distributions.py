import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tetralens.functions import distributions


@pytest.mark.parametrize(
    ("df", "tabulated"),
    [(1, 12.706205), (2, 4.302653), (10, 2.228139), (100, 1.983972), (1e7, 1.959964)],
)
def test_t_critical_values(df, tabulated):
    assert distributions.t_critical_value(0.95, df) == pytest.approx(
        tabulated, abs=1e-6
    )


@given(st.floats(-1e3, 1e3))
def test_t_p_values_match_closed_forms(t):
    assert distributions.t_two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(abs(t))
    )
    assert distributions.t_two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t)
    )


@pytest.mark.parametrize(
    ("value", "df1", "df2"), [(3.708265, 3, 10), (2.695534, 3, 100), (19.0, 2, 2)]
)
def test_f_upper_tail_at_five_percent_critical_values(value, df1, df2):
    assert distributions.f_upper_tail(value, df1, df2) == pytest.approx(0.05, abs=1e-7)


def test_normal_p_value_and_critical_value_agree():
    critical_value = distributions.normal_critical_value(0.95)
    assert distributions.normal_two_sided_p_value(critical_value) == pytest.approx(0.05)


def test_omnibus_statistic_is_chi_squared_for_normal_samples():
    samples = np.random.default_rng(0).normal(size=(20_000, 200))
    samples -= samples.mean(axis=1, keepdims=True)
    m2, m3, m4 = ((samples**power).mean(axis=1) for power in (2, 3, 4))
    statistics = np.vectorize(distributions.omnibus_statistic)(
        200, m3 / m2**1.5, m4 / m2**2
    )
    assert statistics.mean() == pytest.approx(2, abs=0.06)
    assert (statistics > 5.991).mean() == pytest.approx(0.05, abs=0.01)


def test_omnibus_statistic_matches_reference_value():
    # The weights of eleven men, from Shapiro and Wilk (1965).
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    z_scores = (weights - weights.mean()) / weights.std()
    statistic = distributions.omnibus_statistic(
        11, np.mean(z_scores**3), np.mean(z_scores**4)
    )
    assert statistic == pytest.approx(13.034263)


def test_omnibus_statistic_requires_eight_observations():
    assert distributions.omnibus_statistic(7, 0.1, 3.0) is None


def test_digamma_matches_numerical_derivative_of_log_gamma():
    values = np.array([0.05, 1 / 3, 1, 7.5, 1e3])
    derivatives = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (2e-5 * x)
        for x in values
    ]
    assert distributions.digamma(values) == pytest.approx(derivatives, rel=1e-8)
