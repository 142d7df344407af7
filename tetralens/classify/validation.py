"""Holdout validation and k-fold cross-validation."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tetralens.classify.evaluation import roc_auc
from tetralens.classify.models import LEARNERS, Classifier, Learner, fit_all
from tetralens.classify.samples import Samples
from tetralens.operators.frames import union_all
from tetralens.operators.splitting import train_test_split, with_folds
from tetralens.session import run_concurrently


@dataclass(frozen=True)
class Holdout:
    """Samples split into ``train`` and ``test``, and the models fitted on the training set."""

    samples: Samples
    models: Mapping[str, Classifier]

    def scores(self, model_name: str) -> DataFrame:
        """Return each sample's key, label and subset with a model's probability and prediction."""
        scored_df = self.models[model_name].score(self.samples.rows)
        return scored_df.select(
            self.samples.key, self.samples.label, "subset", "probability", "predicted"
        )

    def test_scores(self) -> dict[str, DataFrame]:
        """Return the test set scores, keyed by model name."""
        return {
            name: self.scores(name).where("subset = 'test'") for name in self.models
        }


def fit_holdout(
    samples: Samples,
    learners: Mapping[str, Learner] = LEARNERS,
    test_fraction: float = 0.25,
    seed: int = 42,
) -> Holdout:
    """Split the valid samples into train and test, and fit each learner on the training set."""
    split_samples = samples.with_rows(
        train_test_split(samples.usable().rows, samples.key, test_fraction, seed)
    )
    return Holdout(
        split_samples, fit_all(learners, split_samples.where("subset = 'train'"))
    )


def cross_validate(
    samples: Samples,
    learners: Mapping[str, Learner] = LEARNERS,
    num_folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Run k-fold cross-validation on the valid samples.

    Returns ``model, fold, n_train, n_test, positives, auc``. All models are fitted concurrently.
    """
    cv_samples = samples.with_rows(
        with_folds(samples.usable().rows, samples.key, num_folds, seed)
    )

    def score_fold(fold: int) -> DataFrame:
        test_df = cv_samples.rows.where(f"fold = {fold}")
        return union_all(
            model.score(test_df).withColumn("model", F.lit(name))
            for name, model in fit_all(
                learners, cv_samples.where(f"fold != {fold}")
            ).items()
        ).select("model", "fold", samples.label, "probability")

    jobs = [partial(score_fold, fold) for fold in range(1, num_folds + 1)]
    scores_df = union_all(run_concurrently(samples.rows.sparkSession, jobs))
    n_test = F.col("positives") + F.col("negatives")
    return roc_auc(
        scores_df, samples.label, "probability", by=["model", "fold"]
    ).select(
        "model",
        "fold",
        (F.sum(n_test).over(Window.partitionBy("model")) - n_test).alias("n_train"),
        n_test.alias("n_test"),
        "positives",
        "auc",
    )
