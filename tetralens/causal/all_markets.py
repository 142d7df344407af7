"""Concert effect estimates for the full panel. Markets with missing weeks never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.causal.market_pair import (
    CONTROL_MARKET,
    TREATED_MARKET,
    first_concert_week,
    pair_markets,
    with_log_spend,
)
from tetralens.functions.numeric import indicator, standard_error
from tetralens.operators.panel import aggregate_against_anchors, two_way_fixed_effects
from tetralens.operators.ranking import with_rank_stats
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize


def estimates_by_market(spend: DataFrame, control: int = CONTROL_MARKET) -> DataFrame:
    """Estimate difference-in-differences for every concert market against the same control.

    The two-market regression is saturated (one coefficient for each of its four cells), so the
    estimate and its standard error follow from cell means and sums of squares, and all markets are
    fitted in one aggregation.
    """
    event_weeks = _event_weeks(spend).where(F.col("cbsa_code") != control)
    non_event_filter = "FILTER (WHERE week_num != event_week)"
    market_stats = (
        lookup_join(with_log_spend(spend), event_weeks, ["cbsa_code"])
        .groupBy("cbsa_code", "event_week")
        .agg(
            F.expr("count(log_spend) AS weeks"),
            F.expr("max(log_spend) FILTER (WHERE week_num = event_week - 1) AS pre"),
            F.expr("max(log_spend) FILTER (WHERE week_num = event_week) AS post"),
            F.expr(f"avg(log_spend) {non_event_filter} AS usual"),
            F.expr(f"regr_sxx(log_spend, log_spend) {non_event_filter} AS sse"),
        )
    )
    control_week_count, control_cells = _control_cells(spend, control)
    joined = lookup_join(
        market_stats, control_cells, ["event_week"], "left"
    ).selectExpr(
        "*", f"{control_week_count}L AS control_weeks", "weeks + control_weeks AS n_obs"
    )
    is_estimable = "n_obs > 4 AND post - usual - control_lift IS NOT NULL"
    inverse_cell_sizes = (
        "2 + try_divide(1, weeks - 1) + try_divide(1, control_weeks - 1)"
    )
    variance = f"try_divide(sse + control_sse, n_obs - 4) * ({inverse_cell_sizes})"
    return joined.selectExpr(
        "cbsa_code",
        "event_week",
        "post - pre - control_change AS simple_estimate",
        f"IF({is_estimable}, post - usual - control_lift, NULL) AS regression_estimate",
        f"IF({is_estimable}, sqrt({variance}), NULL) AS std_error",
        "n_obs",
    )


def event_study(spend: DataFrame) -> DataFrame:
    """Estimate the mean effect across concert markets for each week relative to the concert.

    A market's ``gap`` is its change in log spend since the week before its concert, minus the mean
    change between the same two weeks in the never-treated markets.
    """
    panel = materialize(
        _usable_panel(spend).selectExpr("*", "event_week - 1 AS anchor")
    )
    baselines = panel.where("period = anchor").selectExpr(
        "unit", "anchor", "log_spend AS base"
    )
    treated_rows = panel.where("period != anchor")
    comparison_weeks = materialize(
        panel.where("anchor IS NOT NULL")
        .groupBy("period")
        .agg(F.expr("bool_or(period = anchor) AS is_anchor"))
    )
    anchors = (
        row.period for row in comparison_weeks.where("is_anchor").toLocalIterator()
    )
    control_rows = lookup_join(
        panel.where("anchor IS NULL"), comparison_weeks, ["period"]
    )
    mean_control_change = materialize(
        aggregate_against_anchors(
            control_rows, "log_spend", anchors, "avg(log_spend - {anchor})"
        )
    )
    with_baselines = lookup_join(treated_rows, baselines, ["unit", "anchor"])
    return (
        lookup_join(
            with_baselines,
            mean_control_change,
            ["period", "anchor"],
            keys_like=treated_rows,
        )
        .selectExpr(
            "period - event_week AS relative_week", "log_spend - base - result AS gap"
        )
        .groupBy("relative_week")
        .agg(
            F.count("*").alias("market_count"),
            F.avg("gap").alias("effect"),
            standard_error("gap").alias("std_error"),
        )
    )


def placebo_estimates(
    spend: DataFrame, treated: int = TREATED_MARKET, control: int = CONTROL_MARKET
) -> DataFrame:
    """Compute the simple estimate for the treated market and for every never-treated market.

    ``tail_share`` is the fraction of estimates at least as large in absolute value; for the treated
    market it is a permutation p-value.
    """
    event_week = F.lit(pair_markets(spend, treated, control).event_week).cast("bigint")
    post, pre = (
        F.when(F.col("week_num") == week, F.col("log_spend"))
        for week in (event_week, event_week - 1)
    )
    change = F.max(post) - F.max(pre)
    weekly_spend = with_log_spend(spend)
    market = F.col("cbsa_code")
    control_change = weekly_spend.where(market == control).agg(change).scalar()
    estimates = (
        weekly_spend.where(market != control)
        .groupBy("cbsa_code")
        .agg(change.alias("change"), F.count("concert_week_num").alias("concert_rows"))
        .where((market == treated) | (F.col("concert_rows") == 0))
        .select(
            "cbsa_code",
            (market == treated).alias("is_treated"),
            (F.col("change") - control_change).alias("estimate"),
        )
        .where("estimate IS NOT NULL")
    )
    return with_rank_stats(estimates, F.abs("estimate")).selectExpr(
        *estimates.columns, "rows_at_or_above / rows_in_all AS tail_share"
    )


def fixed_effects_estimate(spend: DataFrame) -> DataFrame:
    """Estimate the pooled concert-week effect with market and week fixed effects."""
    in_concert_week = indicator(F.col("period") == F.col("event_week"))
    panel = _usable_panel(spend).withColumn("concert", in_concert_week)
    fit = two_way_fixed_effects(panel, "log_spend", "concert")
    return fit.withColumnRenamed("unit_count", "market_count")


def _event_weeks(spend: DataFrame) -> DataFrame:
    concert_rows = spend.where("concert_week_num IS NOT NULL")
    return concert_rows.groupBy("cbsa_code").agg(
        first_concert_week().alias("event_week")
    )


def _usable_panel(spend: DataFrame) -> DataFrame:
    valid_rows = with_log_spend(spend).where("log_spend IS NOT NULL")
    return lookup_join(
        valid_rows, _event_weeks(spend), ["cbsa_code"], "left"
    ).selectExpr("cbsa_code AS unit", "week_num AS period", "event_week", "log_spend")


def _control_cells(spend: DataFrame, control: int) -> tuple[int, DataFrame]:
    """Return the control's valid week count and its cell statistics per candidate event week."""
    weekly_spend = materialize(
        with_log_spend(spend.where(F.col("cbsa_code") == control))
        .where("log_spend IS NOT NULL")
        .selectExpr("week_num AS event_week", "log_spend")
    )
    week_count, mean, sum_of_squares = weekly_spend.selectExpr(
        "count(*)",
        "zeroifnull(avg(log_spend))",
        "zeroifnull(regr_sxx(log_spend, log_spend))",
    ).first()
    deviation = F.col("log_spend") - mean
    lift = F.try_divide(deviation * week_count, F.lit(week_count - 1))
    lagged_spend = weekly_spend.selectExpr(
        "event_week + 1 AS event_week", "log_spend AS pre"
    )
    cells = weekly_spend.join(lagged_spend, "event_week", "left").select(
        "event_week",
        (F.col("log_spend") - F.col("pre")).alias("control_change"),
        lift.alias("control_lift"),
        F.greatest(sum_of_squares - lift * deviation, F.lit(0.0)).alias("control_sse"),
    )
    return week_count, cells
