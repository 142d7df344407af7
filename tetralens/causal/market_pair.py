"""Difference-in-differences between one concert market and one control market."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.functions.numeric import indicator, positive_log
from tetralens.operators.frames import create_literal_df
from tetralens.operators.regression import LeastSquaresFit, fit_least_squares

# Default markets: the treated market hosted the concert and the control market did not.
TREATED_MARKET = 16980
CONTROL_MARKET = 18140

# Sort order used to test the residuals for serial correlation.
PANEL_ORDER = ("cbsa_code", "week_num")


class Cell(NamedTuple):
    """Row count and log spend for one market in one week."""

    market: int
    week: int
    rows: int
    log_spend: float | None


def first_concert_week() -> Column:
    """Return an aggregate for a market's event week: its first non-null concert week, by week."""
    return F.expr(
        "min_by(concert_week_num, week_num) FILTER (WHERE concert_week_num IS NOT NULL)"
    )


def with_log_spend(spend_df: DataFrame) -> DataFrame:
    """Add ``log_spend``, which is null unless the spend is finite and positive."""
    return spend_df.withColumn("log_spend", positive_log("total_spend"))


@dataclass(frozen=True)
class MarketPair:
    """Weekly data for two markets. ``event_week`` is None if the treated one has no concert."""

    weeks: DataFrame
    treated: int
    control: int
    event_week: int | None

    def cells(self) -> dict[str, Cell]:
        """Return each market's cells for the event week (``post``) and the prior week (``pre``)."""
        if self.event_week is None:
            raise ValueError(f"Market {self.treated} names no concert week")
        keys = {
            f"{arm}_{period}": (market, week)
            for arm, market in (("treated", self.treated), ("control", self.control))
            for period, week in (
                ("pre", self.event_week - 1),
                ("post", self.event_week),
            )
        }
        filters = [
            f"cbsa_code = {market} AND week_num = {week}"
            for market, week in keys.values()
        ]
        stats = self.weeks.selectExpr(
            *[
                f"struct(count_if({cond}), max(log_spend) FILTER (WHERE {cond}))"
                for cond in filters
            ]
        ).first()
        return {
            name: Cell(*keys[name], *row) for name, row in zip(keys, stats, strict=True)
        }

    def two_by_two(self) -> DataFrame:
        """Return the four cells and their DiD estimate; raise unless each has exactly one row."""
        cells = self.cells()
        for market, week, rows, _ in cells.values():
            if rows != 1:
                raise ValueError(
                    f"Market {market} has {rows} rows in week {week}, not exactly one"
                )
        row = (self.event_week, *[cell.log_spend for cell in cells.values()])
        schema = ", ".join(["event_week bigint", *[f"{name} double" for name in cells]])
        return create_literal_df(self.weeks.sparkSession, [row], schema).selectExpr(
            "*",
            "(treated_post - treated_pre) - (control_post - control_pre) AS simple_estimate",
        )

    def regression(self, lasting: bool = False) -> LeastSquaresFit:
        """Regress log spend, over all weeks, on ``post``, ``treat`` and the effect ``post:treat``.

        A concert is a transitory shock, so ``post`` flags only the event week and later weeks count
        as untreated. With ``lasting``, it flags every week from the event onward.
        """
        week, event_week = F.col("week_num"), self._event
        post = indicator(week >= event_week if lasting else week == event_week)
        return self._fit_interaction(self.weeks, "post", post)

    def trend_gap_regression(self) -> LeastSquaresFit:
        """Fit a linear pre-event trend per market; ``week:treat`` is the difference in slopes.

        The design assumes parallel trends, so that term should not differ from zero.
        """
        relative_week = F.col("week_num") - self._event
        return self._fit_interaction(
            self.weeks.where(relative_week < 0), "week", relative_week
        )

    def trends(self) -> DataFrame:
        """Return both markets' weekly log spend, with the event week flagged."""
        return self.weeks.select(
            "cbsa_code",
            "week_num",
            F.when(self._is_treated, "treated").otherwise("control").alias("arm"),
            "log_spend",
            F.col("week_num").eqNullSafe(self._event).alias("is_event_week"),
        )

    @property
    def _event(self) -> Column:
        return F.lit(self.event_week).cast("bigint")

    @property
    def _is_treated(self) -> Column:
        return F.col("cbsa_code") == self.treated

    def _fit_interaction(
        self, df: DataFrame, name: str, time_term: Column
    ) -> LeastSquaresFit:
        treat = indicator(self._is_treated)
        regressors = {
            name: time_term,
            "treat": treat,
            f"{name}:treat": time_term * treat,
        }
        return fit_least_squares(
            df.withColumns(regressors), "log_spend", list(regressors)
        )


def pair_markets(
    spend_df: DataFrame, treated: int = TREATED_MARKET, control: int = CONTROL_MARKET
) -> MarketPair:
    """Filter the panel to the treated and control markets and find the event week."""
    if treated == control:
        raise ValueError("The treated market cannot be its own control")
    pair_df = with_log_spend(spend_df.where(F.col("cbsa_code").isin(treated, control)))
    event_week = (
        pair_df.where(F.col("cbsa_code") == treated)
        .agg(first_concert_week())
        .first()[0]
    )
    return MarketPair(pair_df, treated, control, event_week)
