"""Partial dependence of a model's predictions on each feature (Friedman, 2001)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tetralens.classify.models import Classifier
from tetralens.functions.quoting import sql_double, sql_name, sql_string
from tetralens.operators.frames import ensure_parallelism
from tetralens.operators.ordering import with_running_sums

DEPENDENCE_SCHEMA = (
    "feature string, decile int, feature_value double, mean_probability double"
)


def partial_dependence(model: Classifier, df: DataFrame) -> DataFrame:
    """Return the mean predicted probability with each feature fixed at each of its nine deciles.

    ``df`` must have finite features. Each row is exploded over the grid and scored within its
    partition, so only partial aggregates of the scores are shuffled.
    """
    grid = ", ".join(
        f"struct({sql_string(feature)}, {decile}, {sql_double(value)})"
        for feature, decile, value in _deciles(df, model.features).collect()
    )
    feature_exprs = [
        f"IF(_point.col1 = {sql_string(name)}, _point.col3, {sql_name(name)}) AS {sql_name(name)}"
        for name in model.features
    ]
    exploded_df = ensure_parallelism(df).selectExpr(
        "*", f"explode(array({grid})) AS _point"
    )
    scored_df = model.score(exploded_df.selectExpr("_point", *feature_exprs))
    means_df = scored_df.groupBy("_point").agg(F.avg("probability").alias("mean"))
    return means_df.select("_point.*", "mean").toDF(
        *StructType.fromDDL(DEPENDENCE_SCHEMA).names
    )


def _deciles(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Return each feature's exact deciles: the values at rank ceil(d * n / 10) for d in 1..9."""
    stack_args = ", ".join(
        f"{sql_string(name)}, double({sql_name(name)})" for name in features
    )
    counts_df = (
        df.selectExpr(f"stack({len(features)}, {stack_args}) AS (feature, value)")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("rows"))
    )
    return (
        with_running_sums(counts_df, ["value"], ["rows"], ["feature"])
        .selectExpr("*", "explode(sequence(1, 9)) AS decile")
        .where(
            "(decile * total_rows + 9) DIV 10 BETWEEN running_rows - rows + 1 AND running_rows"
        )
        .select("feature", "decile", "value")
    )
