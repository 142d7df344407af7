"""Jobs that estimate a concert's effect on hotel spending from panel data and write report tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.causal.market_pair import (
    CONTROL_MARKET,
    PANEL_ORDER,
    TREATED_MARKET,
    pair_markets,
)
from tetralens.causal.schema import SPEND_COLUMNS
from tetralens.causal.synthetic_control import synthetic_control
from tetralens.sources.csv_files import read_typed
from tetralens.sources.scratch import materialize
from tetralens.sources.tables import ResultFolder


def run_hotel_study(
    spark: SparkSession,
    spend_csv: str,
    output: str,
    treated: int = TREATED_MARKET,
    control: int = CONTROL_MARKET,
) -> DataFrame:
    """Return one row with the 2x2 and regression difference-in-differences estimates.

    The 2x2 estimate uses the event week and the preceding week, while the regression uses every
    week, so the two generally differ. Writes ``coefficients``, ``fit_summary``,
    ``residual_diagnostics``, ``trends``, ``rejected_rows`` (malformed input) and the returned
    ``estimates``. Fails before writing anything unless there is an event week and both markets
    have exactly one row for it and for the preceding week.
    """
    results = ResultFolder(spark, output)
    spend, rejects = read_typed(spark, spend_csv, SPEND_COLUMNS)
    both_markets = materialize(spend.where(F.col("cbsa_code").isin(treated, control)))
    pair = pair_markets(both_markets, treated, control)
    two_by_two_df = pair.two_by_two()
    fit = pair.regression()
    effect = fit.terms()[-1]
    estimates = two_by_two_df.withColumns(
        {
            "regression_estimate": F.lit(effect.coef).cast("double"),
            "std_error": F.lit(effect.std_error).cast("double"),
            "p_value": F.lit(effect.p_value).cast("double"),
            "n_obs": F.lit(fit.n_obs).cast("bigint"),
        }
    )
    tables = {
        "estimates": estimates,
        "coefficients": fit.coefficient_table(),
        "fit_summary": fit.fit_summary(),
        "residual_diagnostics": fit.residual_diagnostics(PANEL_ORDER),
        "trends": pair.trends(),
        "rejected_rows": rejects,
    }
    return results.write_all(tables)["estimates"]


def run_synthetic_control(
    spend: DataFrame, output: str, treated: int = TREATED_MARKET
) -> DataFrame:
    """Compare the treated market with a synthetic control fitted on all markets without a concert.

    Writes ``donor_weights`` and the returned ``weekly_spend`` up to the event week.
    """
    results = ResultFolder(spend.sparkSession, output)
    weights, weekly_spend = synthetic_control(spend, treated)
    return results.write_all({"donor_weights": weights, "weekly_spend": weekly_spend})[
        "weekly_spend"
    ]
