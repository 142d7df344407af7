import math
import random

import numpy as np
import pytest

from tests.support import assert_rows
from tetralens.classify import evaluation
from tetralens.classify.samples import Samples
from tetralens.operators.frames import create_literal_df


def make_scored_df(spark, rows):
    return create_literal_df(spark, rows, "label int, probability double")


def test_roc_curve_matches_hand_computed_points(spark):
    rows = [
        (1, 0.9),
        (1, 0.8),
        (1, 0.7),
        (0, 0.4),
        (1, 0.4),
        (0, 0.1),
        (5, 0.5),
        (1, None),
        (0, math.nan),
    ]
    expected = [
        (0, 0, None, 0.0, 0.0),
        (1, 0, 0.9, 0.25, 0.0),
        (3, 0, 0.7, 0.75, 0.0),
        (4, 1, 0.4, 1.0, 0.5),
        (4, 2, 0.1, 1.0, 1.0),
    ]
    assert_rows(
        evaluation.roc_curve(make_scored_df(spark, rows), "label", "probability"),
        expected,
    )
    full_curve = evaluation.roc_curve(
        make_scored_df(spark, rows), "label", "probability", drop_intermediate=False
    )
    assert_rows(full_curve, [*expected, (2, 0, 0.8, 0.5, 0.0)])


def test_missing_class_returns_null_rates(spark):
    positives = make_scored_df(spark, [(1, 0.3)])
    curve = evaluation.roc_curve(positives, "label", "probability")
    assert_rows(curve, [(0, 0, None, 0.0, None), (1, 0, 0.3, 1.0, None)])
    assert_rows(evaluation.roc_auc(positives, "label", "probability"), [(1, 0, None)])


def test_auc_matches_pairwise_ranking_and_area_under_simplified_curve(spark):
    rng = random.Random(9)
    rows = [(label, round(rng.gauss(label), 1)) for label in rng.choices((0, 1), k=500)]
    negatives, positives = (
        np.array([s for label, s in rows if label == c]) for c in (0, 1)
    )
    pairwise_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    actual = sorted(
        evaluation.roc_comparison(
            {"my_model": make_scored_df(spark, rows)}, "label"
        ).collect()
    )
    assert [row[1:4] for row in actual[:2]] == [(0, 0, 0), (1, 1, 1)]
    _, point_numbers, fpr, tpr, aucs, legends = zip(*actual[2:], strict=True)
    assert point_numbers == tuple(range(len(point_numbers)))
    assert (aucs[0], np.trapezoid(tpr, fpr)) == pytest.approx(
        (pairwise_auc, pairwise_auc)
    )
    assert set(legends) == {f"My Model (AUC = {pairwise_auc:.2f})"}


def test_score_equal_to_threshold_predicts_class_zero(spark):
    scored_df = make_scored_df(spark, [(1, 0.5), (1, 0.51), (1, 0.9), (None, 0.9)])
    matrix = evaluation.confusion_matrix(
        scored_df, "label", evaluation.classify("probability")
    )
    assert_rows(matrix, [(0, 0, 0), (0, 1, 0), (1, 0, 1), (1, 1, 2)])


def test_sample_validation_checks_features_before_label(spark):
    rows = [
        (1, 1.0, 2, 1),
        (2, math.nan, 2, None),
        (3, 1.0, None, 0),
        (4, 0.0, 2, None),
        (5, 1.0, 2, 7),
    ]
    samples = Samples.of(
        create_literal_df(
            spark, rows, "sample_id int, `a.b` double, c int, quality int"
        )
    )
    expected = [
        (1, "usable", [1.0, 2.0], 1),
        (2, "bad_feature", None, None),
        (3, "bad_feature", None, None),
        (4, "unlabelled", [0.0, 2.0], None),
        (5, "bad_label", [1.0, 2.0], None),
    ]
    assert_rows(samples.feature_matrix(), expected)
    assert_rows(samples.usable().rows, rows[:1])
    assert_rows(
        evaluation.feature_auc(samples), [("a.b", 1, 1, 0.5), ("c", 1, 0, None)]
    )
