"""Tests for the reports that train models, using each report's own hyperparameters."""

import math
from functools import partial

import numpy as np
import pytest

from tetralens.classify import queries
from tetralens.session import run_concurrently
from tetralens.sources.tables import read_table

REPORTS = """wine_random_forest wine_gradient_boosting wine_feature_importance wine_cross_validation
    wine_roc_comparison wine_partial_dependence question_acceptance_model wine_feature_auc
    wine_feature_matrix""".split()


@pytest.fixture(scope="module")
def reports(spark, data_dir):
    """Run the reports concurrently, since boosting launches many small sequential Spark jobs."""

    def run_report(name):
        return getattr(queries, name)(spark, data_dir).toPandas()

    return dict(
        zip(
            REPORTS,
            run_concurrently(spark, [partial(run_report, name) for name in REPORTS]),
        )
    )


@pytest.fixture(scope="module")
def best(reports):
    """Return the wine feature with the highest ``max(auc, 1 - auc)``, stored as ``area``."""
    features = reports["wine_feature_auc"]
    aucs = np.maximum(features.auc, 1 - features.auc)
    return features.assign(area=aucs).nlargest(1, "area").iloc[0]


def area_under_curve(labels, scores):
    diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(diffs).mean() + 1) / 2


@pytest.mark.parametrize("name", [*REPORTS[:2], "question_acceptance_model"])
def test_reports_score_every_sample_and_hold_out_a_quarter(reports, best, name):
    scores = reports[name]
    is_wine = name.startswith("wine")
    key, label = ("sample_id", "quality") if is_wine else ("post_id", "label")
    test_df = scores[scores.subset == "test"]
    assert list(scores) == [key, label, "subset", "probability", "predicted"]
    assert scores[key].is_unique and len(test_df) == math.ceil(len(scores) / 4)
    assert (scores.predicted == (scores.probability > 0.5)).all()
    assert area_under_curve(test_df[label], test_df.probability) > (
        best.area if is_wine else 0.5
    )


def test_importances_sum_to_100_per_model(reports, best):
    by_model = (
        reports["wine_feature_importance"]
        .sort_values("importance_rank")
        .groupby("model")
    )
    assert sorted(by_model.groups) == ["gradient_boosting", "random_forest"]
    for _, group in by_model:
        assert group.importance_rank.tolist() == list(range(1, 13))
        assert group.importance.sum() == pytest.approx(100)
        assert best.feature in list(group.feature[:3])


def test_cross_validation_auc_beats_best_feature(reports, best):
    folds = reports["wine_cross_validation"]
    num_samples = len(reports["wine_random_forest"])
    assert list(folds) == ["model", "fold", "n_train", "n_test", "positives", "auc"]
    assert len(folds.groupby(["model", "fold"])) == len(folds) == 6
    assert set(folds.n_train + folds.n_test) == {num_samples}
    assert folds.groupby("model").auc.mean().min() > best.area


@pytest.mark.parametrize("model", ["random_forest", "gradient_boosting"])
def test_roc_comparison_matches_individual_model_reports(reports, model):
    curve = (
        reports["wine_roc_comparison"]
        .query(f"model == '{model}'")
        .sort_values("point_no")
    )
    test_df = reports[f"wine_{model}"].query("subset == 'test'")
    assert curve.point_no.tolist() == list(range(len(curve)))
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(curve.auc.iloc[0])
    assert area_under_curve(test_df.quality, test_df.probability) == pytest.approx(
        curve.auc.iloc[0]
    )


def test_partial_dependence_is_consistent_with_best_feature(
    spark, data_dir, reports, best
):
    pivoted = reports["wine_partial_dependence"].pivot(
        index="feature", columns="decile"
    )
    valid_df = reports["wine_feature_matrix"].query("status == 'usable'")
    feature_cols = (
        read_table(spark, data_dir, "wine").drop("sample_id", "quality").columns
    )
    decile_indices = [
        math.ceil(decile * len(valid_df) / 10) - 1 for decile in range(1, 10)
    ]
    deciles = np.sort(np.stack(valid_df.features), axis=0)[decile_indices].T
    assert (pivoted.feature_value.loc[feature_cols].to_numpy() == deciles).all()
    means = pivoted.mean_probability
    assert means.mean(axis=1).to_numpy() == pytest.approx(
        valid_df.label.mean(), abs=0.1
    )
    assert best.feature in (means.max(axis=1) - means.min(axis=1)).nlargest(3)
    assert (means[9] - means[1])[best.feature] * (best.auc - 0.5) > 0


def test_reports_are_empty_without_valid_samples(spark, data_dir, tmp_path):
    for name in ("wine", "posts"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    for name in (*REPORTS[:2], "question_acceptance_model", "wine_partial_dependence"):
        actual = getattr(queries, name)(spark, str(tmp_path))
        assert actual.isEmpty() and "probability" in actual.columns[3]
