"""Classifier reports that run on a data directory with the ``wine`` and ``posts`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.classify import evaluation
from tetralens.classify.dependence import DEPENDENCE_SCHEMA, partial_dependence
from tetralens.classify.models import (
    Learner,
    gradient_boosting,
    importance_table,
    standard_learners,
)
from tetralens.classify.samples import Samples
from tetralens.classify.validation import cross_validate, fit_holdout
from tetralens.forum.threads import question_features
from tetralens.functions.numeric import is_finite
from tetralens.operators.frames import create_literal_df, shape
from tetralens.operators.splitting import train_test_split
from tetralens.operators.training import EmptyTrainingSetError
from tetralens.sources.scratch import materialize
from tetralens.sources.tables import read_table

# Reports run on tables of any size, so cap the forest depth to bound the model size.
REPORT_FOREST_DEPTH = 8


def wine_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts, including the key and label columns."""
    return shape(read_table(spark, data_dir, "wine"))


def wine_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's validation status, feature vector and label."""
    return _read_wine_samples(spark, data_dir).feature_matrix()


def wine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid samples deterministically into exactly 75% train and 25% test."""
    valid_df = _read_wine_samples(spark, data_dir).usable().rows
    return train_test_split(valid_df, "sample_id").select(
        "sample_id", "quality", "subset"
    )


def wine_random_forest(
    spark: SparkSession, data_dir: str, forest_depth: int = REPORT_FOREST_DEPTH
) -> DataFrame:
    """Score all valid samples with a random forest trained on 75% of them."""
    return _scores(
        _read_wine_samples(spark, data_dir),
        standard_learners(forest_depth)["random_forest"],
    )


def wine_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid samples with gradient-boosted trees trained on 75% of them."""
    return _scores(_read_wine_samples(spark, data_dir), gradient_boosting)


def wine_feature_importance(
    spark: SparkSession, data_dir: str, forest_depth: int = REPORT_FOREST_DEPTH
) -> DataFrame:
    """Rank the features by importance for each of the two models."""
    holdout = fit_holdout(
        _read_wine_samples(spark, data_dir), standard_learners(forest_depth)
    )
    return importance_table(spark, holdout.models)


def wine_cross_validation(
    spark: SparkSession, data_dir: str, forest_depth: int = REPORT_FOREST_DEPTH
) -> DataFrame:
    """Compare the two models using 3-fold cross-validation."""
    return cross_validate(
        _read_wine_samples(spark, data_dir), standard_learners(forest_depth)
    )


def wine_roc_comparison(
    spark: SparkSession, data_dir: str, forest_depth: int = REPORT_FOREST_DEPTH
) -> DataFrame:
    """Return the test set ROC curves of both models and the random-classifier baseline."""
    holdout = fit_holdout(
        _read_wine_samples(spark, data_dir), standard_learners(forest_depth)
    )
    return evaluation.roc_comparison(holdout.test_scores(), "quality")


def wine_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the GBT probability of good quality on each feature."""
    try:
        holdout = fit_holdout(
            _read_wine_samples(spark, data_dir), {"model": gradient_boosting}
        )
    except EmptyTrainingSetError:
        return create_literal_df(spark, [], DEPENDENCE_SCHEMA)
    return partial_dependence(
        holdout.models["model"], _read_wine_samples(spark, data_dir).usable().rows
    )


def wine_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each feature, as a baseline for the models."""
    return evaluation.feature_auc(_read_wine_samples(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve of a heuristic quality score: alcohol / volatile acidity."""
    acidity = F.col("volatile_acidity")
    is_valid = is_finite("alcohol") & is_finite(acidity) & (acidity > 0)
    wine_df = read_table(spark, data_dir, "wine").where(is_valid)
    return evaluation.roc_curve(wine_df, "quality", F.try_divide("alcohol", acidity))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality confusion matrix for the score alcohol / 21 (threshold: 10.5%)."""
    wine_df = read_table(spark, data_dir, "wine").where(is_finite("alcohol"))
    return evaluation.confusion_matrix(
        wine_df, "quality", evaluation.classify(F.col("alcohol") / 21)
    )


def question_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each forum question gets an accepted answer, using gradient boosting."""
    features_df = materialize(question_features(read_table(spark, data_dir, "posts")))
    return _scores(Samples.of(features_df, "post_id", "label"), gradient_boosting)


def _read_wine_samples(spark: SparkSession, data_dir: str) -> Samples:
    return Samples.of(read_table(spark, data_dir, "wine"))


def _scores(samples: Samples, learner: Learner) -> DataFrame:
    try:
        return fit_holdout(samples, {"model": learner}).scores("model")
    except EmptyTrainingSetError:
        # There is at most one valid sample, and it is assigned to the test set.
        default_exprs = ("'test' AS subset", "0.5D AS probability", "0 AS predicted")
        return samples.usable().rows.selectExpr(
            samples.key, samples.label, *default_exprs
        )
