import math

import pytest

from tests.support import SMALL_LEARNERS, assert_rows
from tetralens.classify.evaluation import feature_auc, roc_auc
from tetralens.classify.models import LEARNERS, Classifier, importance_table
from tetralens.classify.samples import Samples
from tetralens.classify.validation import cross_validate, fit_holdout
from tetralens.sources.tables import read_table


def test_default_hyperparameters(spark):
    forest, boosting = (learner() for learner in LEARNERS.values())
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getSeed()) == (
        100,
        30,
        1,
    )
    assert (forest.getFeatureSubsetStrategy(), forest.getBootstrap()) == ("sqrt", True)
    assert (boosting.getMaxIter(), boosting.getMaxDepth(), boosting.getStepSize()) == (
        100,
        3,
        0.1,
    )
    assert (boosting.getSubsamplingRate(), boosting.getSeed()) == (1, 1)


@pytest.fixture(scope="module")
def wine(spark, data_dir):
    return Samples.of(read_table(spark, data_dir, "wine"))


@pytest.fixture(scope="module")
def best_feature(wine):
    return max(
        (max(row.auc, 1 - row.auc), row.feature) for row in feature_auc(wine).collect()
    )


@pytest.fixture(scope="module")
def holdout(wine):
    return fit_holdout(wine)


@pytest.mark.parametrize("model", LEARNERS)
def test_holdout_scores_beat_best_feature_and_majority_class_baselines(
    wine, holdout, best_feature, model
):
    scores = holdout.test_scores()[model]
    positives, negatives, auc = roc_auc(scores, "quality", "probability").first()
    assert positives + negatives == math.ceil(wine.usable().rows.count() / 4)
    assert auc > best_feature[0]
    assert scores.where("predicted = quality").count() > max(positives, negatives)


@pytest.mark.parametrize("model", LEARNERS)
def test_importances_sum_to_100_with_best_feature_in_top_3(
    spark, wine, holdout, best_feature, model
):
    rows = importance_table(spark, holdout.models).where(f"model = '{model}'").collect()
    assert {row.feature for row in rows} == set(wine.features)
    assert sum(row.importance for row in rows) == pytest.approx(100)
    assert best_feature[1] in [row.feature for row in rows if row.importance_rank <= 3]


def test_scores_are_independent_of_holdout_labels_and_partitioning(wine):
    forest = {"forest": SMALL_LEARNERS["random_forest"]}
    baseline = fit_holdout(wine, forest)
    flipped_df = baseline.samples.rows.selectExpr(
        "sample_id",
        *wine.features,
        "IF(subset = 'test', 1 - quality, quality) AS quality",
    )
    refitted = fit_holdout(wine.with_rows(flipped_df.repartition(5)), forest)
    assert_rows(
        *[
            fit.scores("forest").drop("quality").collect()
            for fit in (baseline, refitted)
        ]
    )


def test_cross_validation_scores_every_sample_once(wine, best_feature):
    valid_df = wine.usable().rows
    folds = sorted(cross_validate(wine, SMALL_LEARNERS).collect())
    assert [row[:2] for row in folds] == [
        (m, fold) for m in sorted(LEARNERS) for fold in (1, 2, 3)
    ]
    assert [row[2:5] for row in folds[:3]] == [row[2:5] for row in folds[3:]]
    assert {row.n_train + row.n_test for row in folds} == {valid_df.count()}
    assert (
        sum(row.positives for row in folds[:3]) == valid_df.where("quality = 1").count()
    )
    assert sum(row.auc for row in folds) / 6 > best_feature[0]


@pytest.mark.parametrize("model", SMALL_LEARNERS)
def test_fit_handles_single_class_and_special_characters_in_column_names(spark, model):
    df = spark.range(20).selectExpr(
        "id", "id / 2 AS `fixed.acidity`", "id AS `free so2`", "0 AS y"
    )
    classifier = Classifier.fit(SMALL_LEARNERS[model], Samples.of(df, "id", "y"))
    assert classifier.features == ("fixed.acidity", "free so2")
    assert classifier.score(df).where("predicted = 0").count() == 20


def test_fit_raises_on_empty_input(wine):
    with pytest.raises(ValueError, match="no usable rows"):
        fit_holdout(wine.where("false"), SMALL_LEARNERS)
