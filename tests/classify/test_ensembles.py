"""Check that block-wise tree training produces the same trees as MLlib's row-wise training."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from tetralens.classify import ensembles
from tetralens.classify.models import Classifier, gradient_boosting, random_forest
from tetralens.classify.samples import Samples
from tetralens.classify.trees import Tree, VarianceImpurity

FOREST = partial(random_forest, trees=12, max_depth=8)
BOOSTING = partial(gradient_boosting, trees=22)
FEATURES = (
    "randn(1) AS a",
    "round(exp(randn(2)), 1) AS b",
    "int(rand(3) < 0.3) AS c",
    "IF(rand(4) < 0.8, 0, rand(5) - 0.5) AS mostly_zero",
    "7 AS constant",
)


def make_samples(
    spark, num_rows, label="a + c * b + randn(6) > 0.5", features=FEATURES
):
    df = spark.range(num_rows, numPartitions=4).selectExpr("id", *features)
    return Samples.of(df.selectExpr("*", f"int({label}) AS y"), "id", "y")


def refuse(*_):
    raise AssertionError("The model was fitted the other way")


def fit_custom_and_mllib(monkeypatch, learner, samples):
    with monkeypatch.context() as patch:
        patch.setattr(ensembles, "MIN_TASK_ROWS", float("inf"))
        expected = Classifier.fit(learner, samples)
    for estimator in (RandomForestClassifier, GBTClassifier):
        monkeypatch.setattr(estimator, "fit", refuse)
    return Classifier.fit(learner, samples), expected


def assert_same_model(actual, expected, samples):
    def get_probabilities(model):
        scored_df = model.score(samples.rows.where("id < 3000")).select(
            "id", "probability"
        )
        return dict(scored_df.collect())

    assert get_probabilities(actual) == pytest.approx(
        get_probabilities(expected), abs=1e-12
    )
    assert dict(actual.importances()) == pytest.approx(
        dict(expected.importances()), abs=1e-9
    )


@pytest.mark.parametrize("learner", [FOREST, BOOSTING], ids=["forest", "boosting"])
def test_blockwise_fit_matches_mllib_on_large_input(
    spark, monkeypatch, tmp_path, learner
):
    samples = make_samples(spark, 60_000)
    actual, expected = fit_custom_and_mllib(monkeypatch, learner, samples)
    assert_same_model(actual, expected, samples)
    assert (
        len({model.pipeline.stages[-1].totalNumNodes for model in (actual, expected)})
        == 1
    )
    actual.save(f"{tmp_path}/model")
    assert_same_model(Classifier.load(f"{tmp_path}/model"), expected, samples)


@pytest.mark.parametrize(
    "learner, arguments",
    [
        pytest.param(
            partial(FOREST, trees=40, seed=-5), (25,), id="trees ending at any level"
        ),
        pytest.param(partial(FOREST, max_depth=10), (2000,), id="more than 255 nodes"),
        pytest.param(FOREST, (200, "a + randn(6) > 0", FEATURES[:1]), id="one feature"),
        pytest.param(FOREST, (50, "false"), id="forest of one class"),
        pytest.param(
            partial(BOOSTING, trees=1), (50, "true"), id="boosting of one class"
        ),
    ],
)
def test_blockwise_fit_matches_mllib_on_edge_cases(
    spark, monkeypatch, learner, arguments
):
    monkeypatch.setattr(ensembles, "MIN_TASK_ROWS", 10)
    samples = make_samples(spark, *arguments)
    assert_same_model(*fit_custom_and_mllib(monkeypatch, learner, samples), samples)


@pytest.mark.parametrize(
    "learner",
    [
        pytest.param(partial(random_forest, trees=3), id="full depth"),
        pytest.param(lambda: FOREST().setMinInstancesPerNode(5), id="other setting"),
        pytest.param(partial(LogisticRegression, maxIter=2), id="other learner"),
    ],
)
def test_unsupported_learners_and_params_fall_back_to_mllib(
    spark, monkeypatch, learner
):
    monkeypatch.setattr(ensembles, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(ensembles, "Draws", refuse)
    samples = make_samples(spark, 50)
    assert Classifier.fit(learner, samples).score(samples.rows).count() == 50


@pytest.mark.parametrize("rounding", [-1e-15, 0, 1e-15])
def test_split_tie_breaking_ignores_rounding_error(rounding):
    counts = [[1, 1], [1, 1]]
    squared_sums = [[0.09, 0.49], [0.49, 0.09]]
    target_sums = [[0.3, -0.7], [-0.7, 0.3 + rounding]]
    tree = Tree(VarianceImpurity).deepened(
        np.array([[counts], [target_sums], [squared_sums]])
    )
    assert tree.splits == {1: (0, 0, pytest.approx(0.25))}
