import math

import numpy as np
import pytest

from tests.causal.test_differences import SCHEMA
from tetralens.causal.synthetic_control import PENALTY, synthetic_control
from tetralens.operators.frames import create_literal_df
from tetralens.plans.hotel_study import run_synthetic_control
from tetralens.sources.tables import read_table


def panel(spark, markets, concert_weeks):
    rows = [
        (
            market,
            week,
            concert_weeks.get(market),
            None if value is None else math.exp(value),
        )
        for market, values in markets.items()
        for week, value in enumerate(values, 1)
    ]
    return create_literal_df(spark, rows, SCHEMA)


def test_donor_weights_are_optimal_on_hotel_panel(spark, data_dir, tmp_path):
    spend = read_table(spark, data_dir, "hotel_spend")
    weeks = (
        run_synthetic_control(spend, str(tmp_path)).toPandas().sort_values("week_num")
    )
    donors = read_table(spark, str(tmp_path), "donor_weights").toPandas()
    pivoted = spend.toPandas().pivot(
        index="week_num", columns="cbsa_code", values="total_spend"
    )
    donor_series = np.log(pivoted.loc[weeks.week_num, donors.cbsa_code].to_numpy())
    weights = donors.weight.to_numpy()
    actual = np.log(weeks.total_spend.to_numpy())
    synthetic = donor_series @ weights + (actual - donor_series @ weights)[:-1].mean()
    assert weeks.is_event_week.tolist() == [False] * (len(weeks) - 1) + [True]
    assert set(weeks.donor_count) == {len(donors)}
    assert weeks.spend_ratio.to_numpy() == pytest.approx(np.exp(actual - synthetic))

    # KKT conditions: shifting weight between donors cannot reduce the loss.
    gradient = (synthetic - actual)[:-1] @ donor_series[:-1] / (
        len(weeks) - 1
    ) + PENALTY * weights
    assert weights.min() == 0 and weights.sum() == pytest.approx(1, abs=1e-9)
    assert gradient[weights > 0] == pytest.approx(gradient.min(), abs=1e-10)


def test_donor_pool_excludes_incomplete_and_treated_markets(spark):
    markets = {
        1: [1, None, 3, 9, 0],
        2: [2, 7, 4, 5],
        3: [2, None, 4, 7],
        4: [1, 1, 3, None],
        5: [1, 1, 3, 9],
    }
    weights, weeks = synthetic_control(panel(spark, markets, {1: 4, 5: 50}), treated=1)
    assert dict(weights.collect()) == pytest.approx({2: 0.5, 3: 0.5})
    ratios = {row.week_num: row.spend_ratio for row in weeks.collect()}
    assert ratios == pytest.approx({1: 1, 3: 1, 4: math.exp(4)})


@pytest.mark.parametrize("concerts", [{}, {1: 1}, {1: 3}, {1: 2, 2: 9}])
def test_results_are_empty_without_pre_period_event_or_donors(spark, concerts):
    spend = panel(spark, {1: [1, 2, None], 2: [1, 2, 3]}, concerts)
    assert all(df.isEmpty() for df in synthetic_control(spend, treated=1))
