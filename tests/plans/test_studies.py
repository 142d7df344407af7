from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import SMALL_LEARNERS, assert_rows, write_files
from tetralens.causal import queries as causal
from tetralens.causal.discontinuity import infer_jump
from tetralens.causal.local_polynomial import as_points
from tetralens.classify.models import Classifier
from tetralens.classify.samples import Samples
from tetralens.classify.validation import fit_holdout
from tetralens.plans.classifier_study import run_classifier_study, score_unlabelled
from tetralens.plans.hotel_study import run_hotel_study
from tetralens.plans.input_profile import profile_inputs
from tetralens.plans.review_mining import run_review_mining
from tetralens.plans.tip_study import run_tip_study
from tetralens.reviews import queries as reviews
from tetralens.sources.csv_files import write_csv
from tetralens.sources.tables import read_table


@pytest.fixture
def exported(spark, data_dir, tmp_path):
    def export_csv(name):
        write_csv(read_table(spark, data_dir, name), str(tmp_path / name))
        return str(tmp_path / name)

    return export_csv


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_review_mining_matches_standalone_queries(spark, data_dir, exported, output):
    word_list = read_table(spark, data_dir, "word_list")
    summary = run_review_mining(spark, exported("reviews"), output, word_list)
    for query in (
        reviews.sentiment_by_restaurant,
        reviews.sentiment_crosstab,
        reviews.aspect_summary,
    ):
        expected = query(spark, data_dir).drop("score_rank")
        assert_rows(summary.select(expected.columns), expected.collect())
    queries_by_table = {
        "complaints": reviews.negative_review_list,
        "aspect_mentions": reviews.aspect_mentions_long,
    }
    for name, query in queries_by_table.items():
        assert_rows(read_table(spark, output, name), query(spark, data_dir).collect())

    topic_words = read_table(spark, output, "topic_words").collect()
    assert_rows(topic_words, reviews.positive_topic_words(spark, data_dir).collect())
    term_matrix = reviews.positive_term_matrix(spark, data_dir)
    ids_by_term = dict(
        term_matrix.groupBy("term").agg(F.collect_set("review_id")).collect()
    )
    cooccurrences = {True: [], False: []}
    for a, b in combinations(topic_words, 2):
        if a.term != b.term:
            cooccurrences[a.topic == b.topic].append(
                len(set(ids_by_term[a.term]) & set(ids_by_term[b.term]))
            )
    assert mean(cooccurrences[True]) > mean(cooccurrences[False])


def test_hotel_study_matches_standalone_queries(spark, data_dir, exported, output):
    estimates = run_hotel_study(spark, exported("hotel_spend"), output).drop("p_value")
    market_row = (
        causal.did_all_markets(spark, data_dir).where("cbsa_code = 16980").first()
    )
    assert_rows(
        estimates, [causal.did_two_by_two(spark, data_dir).first() + market_row[3:]]
    )
    queries_by_table = {
        "coefficients": causal.did_regression,
        "fit_summary": causal.did_fit_summary,
        "residual_diagnostics": causal.did_residual_diagnostics,
        "trends": causal.did_trends,
    }
    for name, query in queries_by_table.items():
        assert_rows(read_table(spark, output, name), query(spark, data_dir).collect())


def test_tip_study_matches_standalone_queries(spark, data_dir, exported, output):
    result = run_tip_study(spark, exported("tips"), output).first()
    assert result[:4] == causal.rd_optimal_bandwidth(spark, data_dir).first()
    points = as_points(causal.rd_margin_means(spark, data_dir), "margin", "tip_pct")
    conventional, robust = infer_jump(points, result.h, result.b)
    assert_rows(
        [result[4:]],
        [
            (
                points.where(F.abs("x") < result.h).count(),
                *conventional[1:3],
                *robust[4:],
            )
        ],
    )
    for name in ("margin_means", "binned_points", "side_trends", "fare_histogram"):
        expected = getattr(causal, f"rd_{name}")(spark, data_dir)
        assert_rows(read_table(spark, output, name), expected.collect())


def test_tip_study_returns_only_counts_with_too_few_points(spark, tmp_path, output):
    rides_path = write_files(
        tmp_path / "rides", {"1.csv": "fare,tip\n9,1\n10,2\n11,NA\n12,2\n"}
    )
    assert_rows(
        run_tip_study(spark, rides_path, output, cutoff=10), [(1, 2, *[None] * 8)]
    )


def test_classifier_study_accounts_for_every_sample(spark, data_dir, exported, output):
    wine = read_table(spark, data_dir, "wine")
    summary = run_classifier_study(
        spark, exported("wine"), output, learners=SMALL_LEARNERS
    ).collect()
    unusable_count = read_table(spark, output, "unusable_samples").count()
    expected = fit_holdout(Samples.of(wine), SMALL_LEARNERS)
    assert {row.model for row in summary} == set(SMALL_LEARNERS)
    for row in summary:
        scores = read_table(spark, output, "test_scores").where(
            F.col("model") == row.model
        )
        assert_rows(scores.drop("model"), expected.test_scores()[row.model].collect())
        assert row.n_train + row.n_test + unusable_count == wine.count()
        assert row.tn + row.fp + row.fn + row.tp == row.n_test
        assert row.fn == scores.where("quality = 1 AND probability <= 0.5").count()
        assert row.top_feature == expected.models[row.model].importances()[0][0]


def test_saved_model_scores_unlabelled_samples(spark, data_dir, output):
    wine = read_table(spark, data_dir, "wine")
    no_features_df = wine.limit(1).select(F.lit(-1).alias("sample_id"))
    samples = Samples.of(wine.unionByName(no_features_df, allowMissingColumns=True))
    scores = score_unlabelled(samples, output, SMALL_LEARNERS["gradient_boosting"])
    assert scores.count() == samples.rows.where("quality IS NULL").count()
    assert_rows(scores.where("sample_id = -1"), [(-1, False, None, None)])
    reordered_df = samples.rows.where("quality IS NULL").select(sorted(wine.columns))
    rescored_df = Classifier.load(f"{output}/model").score_where_possible(reordered_df)
    assert_rows(rescored_df.select(scores.columns), scores.collect())


def test_input_profile_counts_records_and_logs_first_rows(
    spark, data_dir, exported, caplog
):
    with caplog.at_level("INFO", "tetralens"):
        profiles = profile_inputs(
            spark, {name: exported(name) for name in ("reviews", "tips")}
        ).collect()
    assert [
        row.inferred_kind for row in profiles
    ] == "integer text text integer float float".split()
    for source, column, _, row_count, missing_count, _ in profiles:
        values = [
            str(row[column]) for row in read_table(spark, data_dir, source).collect()
        ]
        assert row_count == len(values)
        assert missing_count == sum(
            value in ("None", "nan", "", "NA", "N/A", "null") for value in values
        )
    assert caplog.text.count("'ride_id'") == 5
