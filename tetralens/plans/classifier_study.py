"""Jobs that train and compare classifiers on a sample file and score with a saved model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.classify.evaluation import roc_comparison
from tetralens.classify.models import (
    LEARNERS,
    Classifier,
    Learner,
    gradient_boosting,
    importance_table,
)
from tetralens.classify.samples import USABLE_COLUMN, Samples
from tetralens.classify.validation import fit_holdout
from tetralens.operators.frames import union_all
from tetralens.sources.csv_files import read_typed
from tetralens.sources.tables import ResultFolder

# The cells of the confusion matrix, as (actual, predicted).
_CONFUSION_MATRIX_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def run_classifier_study(
    spark: SparkSession,
    samples_csv: str,
    output: str,
    key: str = "sample_id",
    label: str = "quality",
    learners: Mapping[str, Learner] = LEARNERS,
) -> DataFrame:
    """Train and evaluate each learner on a 75/25 holdout split, and return one row per model.

    Writes ``rejected_rows`` (malformed input), ``unusable_samples`` with their status, and the
    models' ``test_scores``, ``feature_importances``, ``roc_curves`` and the returned
    ``model_summary``. If the file has no key column, row numbers are used as keys.
    """
    results = ResultFolder(spark, output)
    parsed_df, rejects = read_typed(
        spark, samples_csv, {key: "bigint", label: "int"}, "double", key
    )
    samples = Samples.of(parsed_df, key, label)
    results.write("rejected_rows", rejects)
    status_df = samples.rows.withColumn("status", samples.status())
    results.write("unusable_samples", status_df.where(F.col("status") != USABLE_COLUMN))

    holdout = fit_holdout(samples, learners)
    score_dfs = [
        df.withColumn("model", F.lit(name))
        for name, df in holdout.test_scores().items()
    ]
    scores = results.write("test_scores", union_all(score_dfs))
    scores_by_model = {name: scores.where(F.col("model") == name) for name in learners}
    curves = results.write("roc_curves", roc_comparison(scores_by_model, label))
    importances = results.write(
        "feature_importances", importance_table(spark, holdout.models)
    )

    confusion_counts = [
        F.count_if((F.col(label) == actual) & (F.col("predicted") == predicted)).alias(
            name
        )
        for name, (actual, predicted) in _CONFUSION_MATRIX_CELLS.items()
    ]
    summary = (
        scores.groupBy("model")
        .agg(F.count("*").alias("n_test"), *confusion_counts)
        .withColumn("n_train", holdout.samples.rows.count() - F.col("n_test"))
        .join(curves.where("point_no = 0"), "model")
        .join(importances.where("importance_rank = 1"), "model")
        .selectExpr(
            "model",
            "n_train",
            "n_test",
            "auc",
            *_CONFUSION_MATRIX_CELLS,
            "feature AS top_feature",
        )
    )
    return results.write("model_summary", summary)


def score_unlabelled(
    samples: Samples, output: str, learner: Learner = gradient_boosting
) -> DataFrame:
    """Train on all usable samples, and predict labels for the unlabelled ones.

    The model is saved as ``model`` in the output folder and reloaded to compute ``scores``, so
    they match what downstream users of the saved model would get.
    """
    results = ResultFolder(samples.rows.sparkSession, output)
    model_path = f"{results.folder}/model"
    Classifier.fit(learner, samples.usable()).save(model_path)
    unlabelled = samples.rows.where(F.col(samples.label).isNull())
    scored = Classifier.load(model_path).score_where_possible(unlabelled)
    return results.write(
        "scores", scored.select(samples.key, "scorable", "probability", "predicted")
    )
