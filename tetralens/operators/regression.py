"""Ordinary least squares with classical inference.

Spark aggregates the rows to means, covariances and residual moments; only the small system of
normal equations is solved on the driver. An unidentifiable model reports nulls instead of failing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.distributions import (
    f_upper_tail,
    omnibus_statistic,
    t_critical_value,
    t_two_sided_p_value,
)
from tetralens.functions.quoting import sql_double, sql_name
from tetralens.operators.frames import create_literal_df
from tetralens.operators.ordering import with_offset_values, with_row_numbers

P_VALUE_DECIMALS = 6
CONFIDENCE_LEVEL = 0.95

# Regressors count as collinear when their correlation matrix has an eigenvalue this small.
_COLLINEARITY_TOLERANCE = 1e-11
# Residuals this small relative to the outcome are floating-point noise around a perfect fit.
_NOISE_TOLERANCE = 1e-12


class Term(NamedTuple):
    """The estimate and inference for one coefficient."""

    term: str
    coef: float | None = None
    std_error: float | None = None
    t_value: float | None = None
    p_value: float | None = None
    ci_low: float | None = None
    ci_high: float | None = None


class _Solution(NamedTuple):
    coefficients: np.ndarray
    inverse_gram: np.ndarray
    residual_sql: str
    sst: float
    sse: float
    skewness: float
    kurtosis: float


@dataclass(frozen=True)
class LeastSquaresFit:
    """A fitted OLS model and its summary tables."""

    rows: DataFrame
    names: Sequence[str]
    n_obs: int
    solution: _Solution | None

    def terms(self) -> list[Term]:
        """Return each coefficient with its standard error, two-sided t-test and confidence interval."""
        if self.solution is None:
            return [Term(name) for name in self.names]
        dof = self._residual_df
        std_errors = np.sqrt(
            self.solution.sse / dof * np.diag(self.solution.inverse_gram)
        ).tolist()
        t_critical = t_critical_value(CONFIDENCE_LEVEL, dof)
        terms = []
        for name, coef, std_error in zip(
            self.names, self.solution.coefficients.tolist(), std_errors, strict=True
        ):
            t_value = coef / std_error if std_error else None
            p_value = (
                round(t_two_sided_p_value(t_value, dof), P_VALUE_DECIMALS)
                if std_error
                else None
            )
            margin = t_critical * std_error
            terms.append(
                Term(
                    name,
                    coef,
                    std_error,
                    t_value,
                    p_value,
                    coef - margin,
                    coef + margin,
                )
            )
        return terms

    def coefficient_table(self) -> DataFrame:
        """Return ``terms`` as a DataFrame."""
        schema = "term string, " + _double_columns_schema(Term._fields[1:])
        return create_literal_df(self.rows.sparkSession, self.terms(), schema)

    def fit_summary(self) -> DataFrame:
        """Return one row with R-squared, the overall F-test, log-likelihood, AIC and BIC."""
        names = (
            "r_squared adj_r_squared f_value f_p_value log_likelihood aic bic".split()
        )
        values = self._fit_statistics() if self._has_residuals else [None] * len(names)
        schema = "n_obs bigint, " + _double_columns_schema(names)
        return create_literal_df(
            self.rows.sparkSession, [(self.n_obs, *values)], schema
        )

    def residual_diagnostics(self, order_by: Sequence[str]) -> DataFrame:
        """Return one row of normality, autocorrelation (along ``order_by``) and collinearity tests."""
        names = """skewness kurtosis jarque_bera jarque_bera_p omnibus omnibus_p
                   durbin_watson condition_number""".split()
        values = (
            self._diagnostics(order_by) if self._has_residuals else [None] * len(names)
        )
        return create_literal_df(
            self.rows.sparkSession, [values], _double_columns_schema(names)
        )

    @property
    def _residual_df(self) -> int:
        return self.n_obs - len(self.names)

    @property
    def _has_residuals(self) -> bool:
        return self.solution is not None and self.solution.sse > 0

    def _fit_statistics(self) -> list[float]:
        n = self.n_obs
        n_params = len(self.names)
        sse = self.solution.sse
        sst = self.solution.sst
        f_value = (sst - sse) / (n_params - 1) / (sse / self._residual_df)
        log_likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
        return [
            1 - sse / sst,
            1 - sse / sst * (n - 1) / self._residual_df,
            f_value,
            round(
                f_upper_tail(f_value, n_params - 1, self._residual_df), P_VALUE_DECIMALS
            ),
            log_likelihood,
            2 * n_params - 2 * log_likelihood,
            n_params * math.log(n) - 2 * log_likelihood,
        ]

    def _diagnostics(self, order_by: Sequence[str]) -> list[float | None]:
        skewness = self.solution.skewness
        kurtosis = self.solution.kurtosis
        jarque_bera = self.n_obs / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
        omnibus = omnibus_statistic(self.n_obs, skewness, kurtosis)
        return [
            skewness,
            kurtosis,
            jarque_bera,
            math.exp(-jarque_bera / 2),
            omnibus,
            None if omnibus is None else math.exp(-omnibus / 2),
            self._squared_steps(order_by) / self.solution.sse,
            math.sqrt(np.linalg.cond(self.solution.inverse_gram)),
        ]

    def _squared_steps(self, order_by: Sequence[str]) -> float:
        residuals = self.rows.select(
            *order_by, F.expr(self.solution.residual_sql).alias("residual")
        )
        numbered = with_row_numbers(residuals, order_by, "row_no")
        lagged = with_offset_values(
            numbered, "row_no", F.col("residual"), {"previous": -1}
        )
        return lagged.selectExpr("sum(pow(residual - previous, 2))").first()[0]


def fit_least_squares(
    df: DataFrame, outcome: str, regressors: Sequence[str]
) -> LeastSquaresFit:
    """Regress ``outcome`` on an intercept and ``regressors``, using rows where all are finite."""
    columns = [sql_name(name) for name in (*regressors, outcome)]
    finite_df = df.where(
        " AND ".join(f"abs({column}) < double('inf')" for column in columns)
    )
    n_obs, means, covariances = finite_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({column})' for column in columns)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in columns for b in columns)})",
    ).first()
    solution = None
    if n_obs > len(columns):
        covariance = np.reshape(covariances, (len(columns), len(columns)))
        solution = _solve_normal_equations(
            finite_df, columns, n_obs, np.array(means), covariance
        )
    return LeastSquaresFit(finite_df, ["Intercept", *regressors], n_obs, solution)


def _solve_normal_equations(
    df: DataFrame,
    columns: Sequence[str],
    n: int,
    means: np.ndarray,
    covariance: np.ndarray,
) -> _Solution | None:
    """Solve the centred normal equations. The last entry of ``columns`` is the outcome."""
    x_covariance = covariance[:-1, :-1]
    x_means = means[:-1]
    if _is_collinear(x_covariance):
        return None
    slopes = np.linalg.solve(x_covariance, covariance[:-1, -1])
    coefficients = np.array([means[-1] - x_means @ slopes, *slopes])

    back_transform = np.vstack([-x_means, np.eye(len(x_means))])
    inverse_gram = back_transform @ np.linalg.inv(n * x_covariance) @ back_transform.T
    inverse_gram[0, 0] += 1 / n

    terms = zip(coefficients, ["1", *columns[:-1]], strict=True)
    residual_sql = columns[-1] + "".join(
        f" - {sql_double(coef)} * {name}" for coef, name in terms
    )
    variance, skewness, kurtosis = (
        df.selectExpr(f"{residual_sql} AS residual")
        .selectExpr("var_pop(residual)", "skewness(residual)", "kurtosis(residual) + 3")
        .first()
    )
    if variance <= _NOISE_TOLERANCE**2 * (covariance[-1, -1] + means[-1] ** 2):
        variance = 0.0
    sst = n * float(covariance[-1, -1])
    return _Solution(
        coefficients, inverse_gram, residual_sql, sst, n * variance, skewness, kurtosis
    )


def _is_collinear(covariance: np.ndarray) -> bool:
    stddev = np.sqrt(np.diag(covariance))
    if not stddev.all():
        return True
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddev, stddev))[0]
        < _COLLINEARITY_TOLERANCE
    )


def _double_columns_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)
