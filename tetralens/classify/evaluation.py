"""Exact ROC curves, AUC and confusion matrices for any score and a 0/1 label.

Rows with any other label or a missing score are excluded. Tied scores are aggregated before
sorting. Scores are not binned, whereas MLlib's evaluator bins them by default.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.classify.samples import Samples
from tetralens.functions.numeric import as_column, indicator, is_finite
from tetralens.functions.quoting import sql_name
from tetralens.operators.frames import create_literal_df, union_all
from tetralens.operators.ordering import (
    with_offset_values,
    with_row_numbers,
    with_running_sums,
)
from tetralens.session import run_concurrently

_COMPARISON_SCHEMA = """model string, point_no bigint, fpr double, tpr double,
    auc double, legend string"""


def classify(score: Column | str, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0."""
    return indicator(as_column(score) > threshold)


def confusion_matrix(df: DataFrame, label: str, predicted: Column | str) -> DataFrame:
    """Return ``actual, predicted, sample_count`` for all four cells, including empty ones."""
    group_cols = [F.col(label).alias("actual"), as_column(predicted).alias("predicted")]
    labelled_df = df.where(F.col(label).isin(0, 1))
    counts_df = labelled_df.groupBy(*group_cols).agg(F.count("*").alias("sample_count"))
    grid_df = create_literal_df(
        df.sparkSession, product((0, 1), (0, 1)), "actual int, predicted int"
    )
    return grid_df.join(counts_df, ["actual", "predicted"], "left").fillna(0)


def roc_curve(
    df: DataFrame, label: str, score: Column | str, drop_intermediate: bool = True
) -> DataFrame:
    """Return ``tp, fp, threshold, tpr, fpr`` per distinct score, plus an origin row at (0, 0).

    ``drop_intermediate`` drops interior points between two equal steps, which don't change the
    shape of the curve.
    """
    return _roc_points(_counts_by_threshold(df, label, score), drop_intermediate)


def roc_auc(
    df: DataFrame, label: str, score: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``positives, negatives, auc`` per group; the AUC is null if a class is missing."""
    return _compute_auc(_counts_by_threshold(df, label, score, by), by)


def feature_auc(samples: Samples) -> DataFrame:
    """Compute the univariate AUC of each feature, over the samples where it is finite."""
    feature_cols = [sql_name(name) for name in samples.features]
    long_df = samples.rows.unpivot(
        sql_name(samples.label), feature_cols, "feature", "value"
    )
    auc_df = roc_auc(
        long_df.where(is_finite("value")), samples.label, "value", by=["feature"]
    )
    feature_rows = [(name,) for name in samples.features]
    features_df = create_literal_df(
        samples.rows.sparkSession, feature_rows, "feature string"
    )
    return features_df.join(auc_df, "feature", "left").fillna(
        0, ["positives", "negatives"]
    )


def roc_comparison(scored: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Return ROC curves, AUCs and legends for each model's ``probability`` and for chance."""
    spark = next(iter(scored.values())).sparkSession
    baseline = [("baseline", i, i, i, 0.5, "Baseline (Random Guess)") for i in (0, 1)]
    tasks = [partial(_labelled_curve, name, df, label) for name, df in scored.items()]
    return union_all(
        [
            create_literal_df(spark, baseline, _COMPARISON_SCHEMA),
            *run_concurrently(spark, tasks),
        ]
    )


def _counts_by_threshold(
    df: DataFrame, label: str, score: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    label_col = F.col(label)
    score_col = as_column(score).cast("double")
    counts_df = (
        df.where(label_col.isin(0, 1) & score_col.isNotNull() & ~F.isnan(score_col))
        .groupBy(*by, score_col.alias("threshold"))
        .agg(
            F.count_if(label_col == 1).alias("pos"),
            F.count_if(label_col == 0).alias("neg"),
        )
        .withColumn("steps", F.lit(1))
    )
    return with_running_sums(
        counts_df, [F.desc("threshold")], ["pos", "neg", "steps"], by
    )


def _roc_points(thresholds_df: DataFrame, drop_intermediate: bool = True) -> DataFrame:
    if drop_intermediate:
        step = F.struct("pos", "neg")
        lead_df = with_offset_values(
            thresholds_df, "running_steps", step, {"next_step": 1}
        )
        thresholds_df = lead_df.where(
            (F.col("running_steps") == 1) | ~step.eqNullSafe(F.col("next_step"))
        )
    points_df = thresholds_df.selectExpr(
        "running_pos AS tp",
        "running_neg AS fp",
        "threshold",
        "try_divide(running_pos, total_pos) AS tpr",
        "try_divide(running_neg, total_neg) AS fpr",
    )
    origin_df = thresholds_df.selectExpr(
        "0L AS tp",
        "0L AS fp",
        "double(NULL) AS threshold",
        "try_divide(0, max(total_pos)) AS tpr",
        "try_divide(0, max(total_neg)) AS fpr",
    )
    return origin_df.union(points_df)


def _compute_auc(thresholds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    concordant_pairs = F.expr("sum(neg * (running_pos - pos / 2))")
    return thresholds_df.groupBy(*by).agg(
        F.expr("zeroifnull(sum(pos)) AS positives"),
        F.expr("zeroifnull(sum(neg)) AS negatives"),
        F.try_divide(concordant_pairs, F.expr("double(sum(pos)) * sum(neg)")).alias(
            "auc"
        ),
    )


def _labelled_curve(model: str, scored: DataFrame, label: str) -> DataFrame:
    thresholds_df = _counts_by_threshold(scored, label, "probability")
    auc = _compute_auc(thresholds_df).first().auc
    auc_text = "n/a" if auc is None else f"{auc:.2f}"
    return with_row_numbers(_roc_points(thresholds_df), ["fp", "tp"], "place").select(
        F.lit(model).alias("model"),
        (F.col("place") - 1).alias("point_no"),
        "fpr",
        "tpr",
        F.lit(auc).cast("double").alias("auc"),
        F.lit(f"{model.replace('_', ' ').title()} (AUC = {auc_text})").alias("legend"),
    )
