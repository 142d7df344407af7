"""Synthetic control estimator (Abadie, Diamond and Hainmueller, 2010).

The donor pool can be arbitrarily large, while the number of weeks stays small. The weights are
therefore solved through the dual problem, which has one variable per week plus one: a donor's
weight is ``max(0, profile . dual) / penalty``. Each Newton step is one aggregation over the donors.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.causal.market_pair import (
    TREATED_MARKET,
    first_concert_week,
    with_log_spend,
)
from tetralens.functions.quoting import sql_double, sql_doubles
from tetralens.operators.frames import create_literal_df, with_columns_once
from tetralens.sources.scratch import materialize

PENALTY = 0.01

_MAX_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-10
_WEEKS_SCHEMA = """week_num bigint, is_event_week boolean, total_spend double,
    synthetic_spend double, spend_ratio double, donor_count bigint"""


class SyntheticControl(NamedTuple):
    """Donor weights (``weights``) and weekly actual and synthetic spend (``weeks``)."""

    weights: DataFrame
    weeks: DataFrame


def synthetic_control(
    spend_df: DataFrame, treated: int = TREATED_MARKET, penalty: float = PENALTY
) -> SyntheticControl:
    """Fit a synthetic control for ``treated``, using the markets without a concert as donors.

    Synthetic log spend is an intercept plus a weighted mean of the donors' log spend. The weights
    are non-negative, sum to 1, and minimise the pre-event mean squared error plus ``penalty`` times
    their sum of squares. Donors must have a log spend in every pre-event week and the event week.
    Both DataFrames are empty if there is no event week, pre-event week or eligible donor.
    """
    spark = spend_df.sparkSession
    panel_df = with_log_spend(spend_df)
    treated_df = panel_df.where(F.col("cbsa_code") == treated)
    (event,) = treated_df.agg(first_concert_week()).first()
    obs_df = treated_df.where(F.col("week_num") <= event).select(
        "week_num", "total_spend", "log_spend"
    )
    weeks = sorted(obs_df.dropna().collect())
    donors_df, donor_count = None, 0
    if len(weeks) > 1 and weeks[-1].week_num == event:
        donors_df = materialize(
            _build_donor_pool(panel_df, [week.week_num for week in weeks])
        )
        donor_count = donors_df.count()
    if not donor_count:
        schemas = ("cbsa_code bigint, weight double", _WEEKS_SCHEMA)
        return SyntheticControl(
            *[create_literal_df(spark, [], schema) for schema in schemas]
        )

    target = np.array([week.log_spend for week in weeks[:-1]])
    dual = _solve_dual(donors_df, target - target.mean(), penalty)
    weighted_df = _with_margin(donors_df, dual).withColumn(
        "weight", F.expr(f"greatest(margin, 0) / {sql_double(penalty)}")
    )
    sums = weighted_df.selectExpr(
        *[f"sum(weight * path[{i}])" for i in range(len(weeks))]
    ).first()
    rows = [
        (week, week == event, actual, synthetic, actual / synthetic, donor_count)
        for (week, actual, _), synthetic in zip(
            weeks, np.exp(target.mean() + sums), strict=True
        )
    ]
    weights_df = weighted_df.select("cbsa_code", "weight")
    return SyntheticControl(weights_df, create_literal_df(spark, rows, _WEEKS_SCHEMA))


def _build_donor_pool(panel_df: DataFrame, weeks: list[int]) -> DataFrame:
    """Return the eligible donors with their ``path`` and ``profile`` arrays.

    ``path`` is log spend minus its pre-event mean. ``profile`` replaces its last element with 1.
    """
    n_pre = len(weeks) - 1
    is_valid = F.col("week_num").isin(weeks) & F.col("log_spend").isNotNull()
    return (
        panel_df.groupBy("cbsa_code")
        .agg(
            F.count("concert_week_num").alias("concerts"),
            F.collect_list(F.when(is_valid, F.struct("week_num", "log_spend"))).alias(
                "weeks"
            ),
            F.avg(F.when(F.col("week_num").isin(weeks[:-1]), F.col("log_spend"))).alias(
                "level"
            ),
        )
        .where(f"concerts = 0 AND size(weeks) = {len(weeks)}")
        .selectExpr(
            "cbsa_code",
            "transform(sort_array(weeks), w -> w.log_spend - level) AS path",
        )
        .selectExpr("*", f"array_append(slice(path, 1, {n_pre}), 1D) AS profile")
    )


def _solve_dual(donors_df: DataFrame, target: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the dual objective using Newton's method with backtracking.

    The objective is convex, and quadratic for a fixed set of active (positive-weight) donors.
    """
    rhs = np.append(target, 1)
    ridge = np.diag([len(target)] * len(target) + [0])

    def compute_hessian_and_loss(dual: np.ndarray) -> tuple[np.ndarray, float]:
        hessian = ridge + _active_donor_gram(donors_df, dual) / penalty
        return hessian, dual @ hessian @ dual / 2 - rhs @ dual

    dual = np.append(np.zeros(len(target)), penalty)
    (hessian, loss), step_size = compute_hessian_and_loss(dual), 1.0
    for _ in range(_MAX_STEPS):
        gradient = hessian @ dual - rhs
        if np.abs(gradient).max() <= _CONVERGENCE_TOLERANCE:
            return dual
        trial_dual = dual - step_size * np.linalg.solve(hessian, gradient)
        trial_hessian, trial_loss = compute_hessian_and_loss(trial_dual)
        if trial_hessian[
            -1, -1
        ] > 0 and trial_loss <= loss + _CONVERGENCE_TOLERANCE * abs(loss):
            dual, hessian, loss, step_size = trial_dual, trial_hessian, trial_loss, 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"The donors' weights did not converge in {_MAX_STEPS} steps")


def _active_donor_gram(donors_df: DataFrame, dual: np.ndarray) -> np.ndarray:
    sum_exprs = ", ".join(
        f"sum(value * profile[{col_idx}])" for col_idx in range(len(dual))
    )
    gram_df = (
        _with_margin(donors_df, dual)
        .where("margin > 0")
        .selectExpr("profile", "posexplode(profile) AS (row, value)")
        .groupBy("row")
        .agg(F.expr(f"array({sum_exprs})"))
    )
    gram = np.zeros((len(dual), len(dual)))
    for row_idx, sums in gram_df.collect():
        gram[row_idx] = sums
    return gram


def _with_margin(df: DataFrame, dual: np.ndarray) -> DataFrame:
    products = f"zip_with(profile, array({sql_doubles(dual)}), (a, b) -> a * b)"
    return with_columns_once(
        df, margin=F.expr(f"aggregate({products}, 0D, (a, b) -> a + b)")
    )
