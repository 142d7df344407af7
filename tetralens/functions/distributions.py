"""Tail probabilities and critical values for the test statistics reported by fitted models."""

import math
from statistics import NormalDist

import numpy as np

_MAX_FRACTION_TERMS = 100_000
_TINY = 1e-300


def normal_two_sided_p_value(z: float) -> float:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2))


def normal_critical_value(confidence: float) -> float:
    """Return the two-sided standard normal critical value for a confidence level."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def f_upper_tail(value: float, numerator_df: float, denominator_df: float) -> float:
    """Return P(F >= value), the survival function of the F-distribution."""
    if value <= 0:
        return 1.0
    odds = numerator_df * value / denominator_df
    return _incomplete_beta(
        denominator_df / 2, numerator_df / 2, 1 / (1 + odds), odds / (1 + odds)
    )


def t_two_sided_p_value(t: float, df: float) -> float:
    """Return P(|T| >= |t|) for Student's t-distribution."""
    return f_upper_tail(t * t, 1, df)


def t_critical_value(confidence: float, df: float) -> float:
    """Find the two-sided Student's t critical value for a confidence level by bisection."""
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, df) > 1 - confidence:
        low, high = high, 2 * high
    while high - low > 1e-14 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if t_two_sided_p_value(mid, df) > 1 - confidence else (low, mid)
        )
    return (low + high) / 2


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float | None:
    """Compute D'Agostino's K-squared normality test statistic.

    It follows a chi-squared distribution with 2 degrees of freedom for a normal sample and is
    undefined for fewer than eight observations. See D'Agostino, Belanger and D'Agostino (1990).
    """
    if n < 8:
        return None
    kurtosis_z = _kurtosis_z_score(n, kurtosis)
    if kurtosis_z is None:
        return None
    return _skewness_z_score(n, skewness) ** 2 + kurtosis_z**2


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute the digamma function of positive values to nine decimal places (DLMF 5.11.2)."""
    shifted = values + 6
    inv_sq = shifted**-2.0
    series = inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240)))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (values + step) for step in range(6))
    )


def _skewness_z_score(n: int, skewness: float) -> float:
    scaled = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta2 - 1)) - 1
    return math.asinh(scaled * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )


def _kurtosis_z_score(n: int, kurtosis: float) -> float | None:
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / skew * (2 / skew + math.sqrt(1 + 4 / skew**2))
    denominator = 1 + (kurtosis - mean) / math.sqrt(variance) * math.sqrt(
        2 / (shape - 4)
    )
    if denominator == 0:
        return None
    cbrt_variance = 2 / (9 * shape)
    return (1 - cbrt_variance - math.cbrt((1 - 2 / shape) / denominator)) / math.sqrt(
        cbrt_variance
    )


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Compute the regularized incomplete beta I_x(a, b) by continued fraction (DLMF 8.17.22)."""
    if x == 0:
        return 0.0
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in range(1, _MAX_FRACTION_TERMS):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = (1 + term / lentz_c) or _TINY
        lentz_d = 1 / ((1 + term * lentz_d) or _TINY)
        fraction *= lentz_c * lentz_d
        if step % 2 and abs(lentz_c * lentz_d - 1) < 1e-15:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
