"""All review texts in this module are synthetic test data."""

import math
import random
import string

from tests.support import assert_rows, physical_plan
from tetralens.operators.frames import create_literal_df
from tetralens.reviews import restaurants
from tetralens.reviews.sentiment import sentiment_category, with_sentiment

# Maps each text to its expected valence sum before normalization to [-1, 1].
RULE_CASES = {
    None: 0,
    " \n!!!": 0,
    '"good".': 2,
    "GOOD rice": 2.733,
    "GOOD RICE a": 2,
    "very bad": -2.793,
    "very xx yy good": 2 + 0.293 * 0.9,
    "very xx yy zz good": 2,
    "slightly meh": 0.093,
    "not a a a good": -1.48,
    "wasn't very good": 2.293 * -0.74,
    "very not good": -1.48 - 0.293 * 0.95,
    "no good": 0.8,
    "good BUT bad but good": 1 - 3.75 + 3,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "good?": 2,
    "good? ?": 2.36,
    "good?????": 2.96,
    "okay meh okay fine meh okay meh!!": 0,
}
PHRASE_RULE_CASES = {
    "kind of good": 2 - 0.293,
    "sort of bad": -2.5 + 0.293,
    "kind staff": 2.2,
    "it is the bomb": 3,
    "not the bomb": 3 * -0.74,
    "bad ass": 1.5,
    "kiss of death": -1.5,
    "never so good": 2.293 * 1.5,
    "never this very good": 2.293 * 1.25,
    "least good": -1.48,
    "at least good": 2,
    "VERY good": 2 + 0.293 + 0.733,
    "VERY GOOD": 2.293,
}


def normalize_score(total):
    return round(total / math.sqrt(total * total + 15), 4)


def score(spark, word_list, texts, full_rules=False):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return with_sentiment(df, "text", word_list, full_rules).drop("sentiment_category")


def reference_valence_sum(text, lexicon):
    def apply_boost(value, amount):
        return value + amount * ((value > 0) - (value < 0))

    raw_words = [
        word
        for chunk in text.split()
        if len(word := chunk.strip(string.punctuation)) > 1
    ]
    words = [word.lower() for word in raw_words]
    total = 0.0
    for index, word in enumerate(words):
        value = lexicon.get(word, [None])[0] or 0.0
        if raw_words[index].isupper() and not all(map(str.isupper, raw_words)):
            value = apply_boost(value, 0.733)
        for prev_word, decay in zip(
            reversed(words[:index]), (1, 0.95, 0.9), strict=False
        ):
            valence, boost, is_negation = lexicon.get(prev_word, (None, None, False))
            if valence is None:
                value = apply_boost(value, (boost or 0) * decay)
                value *= -0.74 if is_negation or "n't" in prev_word else 1
        total += value * (
            1 if "but" not in words else 1.5 if "but" in words[:index] else 0.5
        )
    question_boost = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(text.count("?"), 0.96)
    return apply_boost(
        round(total, 9), 0.292 * min(text.count("!"), 4) + question_boost
    )


def test_basic_rules_produce_expected_scores(spark, word_list):
    expected = [(text, normalize_score(total)) for text, total in RULE_CASES.items()]
    assert_rows(score(spark, word_list, RULE_CASES), expected)


def test_phrase_rules_extend_basic_rules(spark, word_list):
    expected = [
        (text, normalize_score(total))
        for text, total in (RULE_CASES | PHRASE_RULE_CASES).items()
    ]
    assert_rows(
        score(spark, word_list, RULE_CASES | PHRASE_RULE_CASES, full_rules=True),
        expected,
    )


def test_random_texts_match_reference_implementation(spark, word_list):
    lexicon = {row.word: row[1:4] for row in word_list.collect()}
    rng = random.Random(5)
    words = [*lexicon, "but", "isn't", "a", "15", "été", "😀", "😀😀"]
    words += [word.upper() for word in words] + [word.title() for word in words]
    separators = [
        " ",
        " ",
        " ",
        "\n",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "! ",
        "? ",
        ' "',
        "... ",
        "-",
    ]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(size % 14))
        for size in range(3_000)
    ]
    expected = [
        (text, normalize_score(reference_valence_sum(text, lexicon))) for text in texts
    ]
    assert_rows(score(spark, word_list, texts), expected)


def test_long_text_is_not_truncated(spark, word_list):
    text = "okay okay meh " * 50_000 + "bad"
    assert score(
        spark, word_list, [text], full_rules=True
    ).first().compound_score == normalize_score(-2.5)


def test_filtered_scoring_avoids_shuffle_and_recomputation(spark, word_list):
    scored = with_sentiment(
        spark.range(9).selectExpr("string(id) AS text"), "text", word_list
    )
    plan = physical_plan(scored.where("sentiment_category = 'Negative'"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_scores_at_threshold_are_not_neutral(spark):
    scores = create_literal_df(spark, [(-0.05,), (0.0499,), (0.05,)], "score double")
    labels = [
        label for (label,) in scores.select(sentiment_category("score")).collect()
    ]
    assert labels == ["Negative", "Neutral", "Positive"]


def test_restaurant_reports(spark, word_list):
    rows = [
        (9, "A", "bad"),
        (2, "A", "bad"),
        (3, "a", "bad"),
        (4, "B", None),
        (5, None, "good"),
    ]
    reviews = create_literal_df(
        spark, rows, "review_id bigint, restaurant string, review string"
    )
    scored = with_sentiment(reviews, "review", word_list)
    bad_score = normalize_score(-2.5)
    expected_ranking = [
        ("B", 1, 0.0, 1),
        ("A", 2, bad_score, 2),
        ("a", 1, bad_score, 2),
    ]
    assert restaurants.sentiment_ranking(scored).collect() == expected_ranking
    assert_rows(
        restaurants.sentiment_crosstab(scored),
        [("A", 2, 0, 0), ("a", 1, 0, 0), ("B", 0, 1, 0)],
    )
    assert_rows(
        restaurants.list_negative_reviews(scored, "A"), [(1, 2, "bad"), (2, 9, "bad")]
    )
    assert restaurants.list_negative_reviews(scored, "B").isEmpty()
