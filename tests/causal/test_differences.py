import math
import random

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows, open_duckdb
from tetralens.causal import queries
from tetralens.causal.market_pair import CONTROL_MARKET, TREATED_MARKET, pair_markets
from tetralens.definitions import load_sql_definition
from tetralens.operators.frames import create_literal_df

SCHEMA = (
    "cbsa_code bigint, week_num bigint, concert_week_num bigint, total_spend double"
)


def pair(spark, treated, control, concert_weeks):
    """Build a market pair from weekly log spend starting at week 1, with rows in reverse order."""
    weeks = enumerate(zip(concert_weeks, treated, strict=True), 1)
    rows = [
        (TREATED_MARKET, week, concert, math.exp(y)) for week, (concert, y) in weeks
    ]
    rows += [
        (CONTROL_MARKET, week, None, math.exp(y)) for week, y in enumerate(control, 1)
    ]
    return pair_markets(create_literal_df(spark, [*rows[::-1], (1, 3, 3, 9.0)], SCHEMA))


def test_regression_uses_all_weeks_and_simple_estimate_uses_two(spark):
    markets = pair(spark, [1, 2, 5], [1, 1, 2], [None, 3, 2])
    assert_rows(markets.two_by_two(), [(3, 2.0, 5.0, 1.0, 2.0, 2.0)])
    terms = [term[:3] for term in markets.regression().terms()]
    expected = [
        ("Intercept", 1, 0.125),
        ("post", 1, 0.375),
        ("treat", 0.5, 0.25),
        ("post:treat", 2.5, 0.75),
    ]
    assert_rows(
        terms, [(name, coef, math.sqrt(variance)) for name, coef, variance in expected]
    )


def test_post_event_weeks_are_treated_only_for_lasting_effect(spark):
    markets = pair(spark, [1, 1, 4, 4], [1, 1, 1, 1], [3] * 4)
    assert markets.regression().terms()[-1].coef == pytest.approx(2)
    assert markets.regression(lasting=True).terms()[-1].coef == pytest.approx(3)


def test_trend_gap_uses_only_pre_event_weeks(spark):
    markets = pair(spark, [1, 1.5, 2, 9], [3, 3.1, 3.2, 0], [4] * 4)
    gap = markets.trend_gap_regression().terms()[-1]
    assert (gap.term, gap.coef) == ("week:treat", pytest.approx(0.4))


@pytest.mark.parametrize(
    ("concert", "message"), [(None, "no concert week"), (1, "0 rows in week 0")]
)
def test_two_by_two_raises_on_missing_cells(spark, concert, message):
    with pytest.raises(ValueError, match=message):
        pair(spark, [1, 2, 3], [1, 2, 2], [concert] * 3).two_by_two()


def test_two_by_two_raises_on_duplicate_cells(spark):
    weeks = pair(spark, [1, 2], [1, 2], [2, 2]).weeks
    with pytest.raises(ValueError, match="2 rows"):
        pair_markets(weeks.union(weeks)).two_by_two()


def test_zero_spend_in_event_week_returns_null_estimates(spark):
    markets = pair(spark, [1, 2, -math.inf, 1], [1, 1, 2, 3], [3] * 4)
    assert markets.two_by_two().first().simple_estimate is None
    assert [term.coef for term in markets.regression().terms()] == [None] * 4


@pytest.mark.parametrize(
    "name", ["did_all_markets", "did_event_study", "did_placebo_markets"]
)
@pytest.mark.parametrize("control_weeks", [(1, 2, 3, 4, 6), (2, 3), (3,), ()])
def test_panel_reports_match_sql_on_unbalanced_panel(
    spark, tmp_path, name, control_weeks
):
    rng = random.Random(8)
    rows = [(CONTROL_MARKET, week, None, rng.uniform(1, 9)) for week in control_weeks]
    rows += [(TREATED_MARKET, week, 3, rng.uniform(1, 9)) for week in range(1, 7)]
    for market in range(60):
        concert = rng.choice([None, None, 1, 2, 3, 5, 9])
        for week in rng.sample(range(1, 7), rng.randint(1, 6)):
            spend = rng.choice([None, 0.0, math.nan, *[rng.uniform(1, 9)] * 12])
            rows.append((market, week, rng.choice([None, concert, concert]), spend))
    create_literal_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "hotel_spend.parquet")
    )
    actual = getattr(queries, name)(spark, str(tmp_path))
    assert_matches_sql(actual, load_sql_definition(f"causal/{name}"), str(tmp_path))


def test_full_panel_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    rows = open_duckdb(data_dir).sql(f"""
        SELECT cbsa_code, week_num, if(week_num = event_week, 1, 0), y
        FROM ({load_sql_definition("causal/market_weeks")}) WHERE y IS NOT NULL""")
    markets, weeks, d, y = np.array(rows.fetchall()).T
    design = np.column_stack(
        [d, *[labels[:, None] == np.unique(labels) for labels in (markets, weeks)]]
    )
    actual = queries.did_fixed_effects(spark, data_dir).drop("std_error")
    assert_rows(
        actual, [(np.linalg.lstsq(design, y)[0][0], len(y), len(set(markets)), d.sum())]
    )


@pytest.mark.parametrize(
    "report", [queries.did_lasting_effect, queries.did_parallel_trends]
)
def test_lasting_effect_and_parallel_trends_match_numpy_reference(
    spark, data_dir, report
):
    weeks = queries.did_trends(spark, data_dir).dropna().toPandas()
    event_time = weeks.week_num - weeks.week_num[weeks.is_event_week].iloc[0]
    lasting = report is queries.did_lasting_effect
    timing, mask = (
        (event_time >= 0, event_time.notna())
        if lasting
        else (event_time, event_time < 0)
    )
    treat = weeks.arm == "treated"
    design = np.column_stack([np.ones(len(weeks)), timing, treat, timing * treat])
    expected = np.linalg.lstsq(design[mask], weeks.log_spend[mask])[0]
    actual = report(spark, data_dir).collect()
    assert actual[-1].term == ("post:treat" if lasting else "week:treat")
    assert [row.coef for row in actual] == pytest.approx(expected)
