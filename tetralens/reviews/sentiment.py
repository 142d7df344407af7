"""Lexicon-based sentiment scoring, with rules for emphasis, negation and contrast.

Implements VADER (Hutto and Gilbert, 2014) as Spark array expressions over each row's tokens, so
scoring needs no shuffle or Python worker and supports streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_doubles, sql_name
from tetralens.operators.frames import with_columns_once
from tetralens.reviews.cues import CUE_COLUMNS, with_cues
from tetralens.reviews.phrases import with_phrase_cues

NEGATIVE, NEUTRAL, POSITIVE = CATEGORIES = ("Negative", "Neutral", "Positive")

# Empirical weights from VADER.
BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_MARK_INCREMENTS = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALISATION_ALPHA = 15
SCORE_DECIMALS = 4

# The valence of word i after applying the preceding modifiers, nearest first.
_MODIFIED_VALENCE = f"""aggregate(
    sequence(1, {len(BOOST_BY_DISTANCE)}),
    _cues[i].valence,
    (value, back) -> IF(
        get(_cues, i - back) IS NULL,
        value,
        _cues[i - back].factor * (value + signum(value)
            * _cues[i - back].boost * array({sql_doubles(BOOST_BY_DISTANCE)})[back - 1])))"""

_VALENCE_SUM = f"""aggregate(
    filter(sequence(0, size(_cues)), i -> get(_cues, i).valence IS NOT NULL),
    0D,
    (total, i) -> total + {_MODIFIED_VALENCE}
        * CASE WHEN i < _but THEN {BEFORE_BUT}D WHEN i > _but THEN {AFTER_BUT}D ELSE 1D END)"""


def with_sentiment(
    df: DataFrame, text_col: str, word_list: DataFrame, full_rules: bool = False
) -> DataFrame:
    """Add ``compound_score``, from -1 to 1, and its ``sentiment_category``; null text scores 0.

    A word's valence is amplified if it is in all caps and some other word is not. Each of the three
    preceding words may then boost, dampen or negate it. Words after the first "but" are weighted
    more than those before it, and exclamation and question marks amplify the sum.

    ``full_rules`` enables the phrase rules: idioms have their own valence, "kind of" dampens,
    "never so" intensifies, "least" negates except in "at least", and all-caps boosters have a
    larger boost. Scores are unchanged for texts that match none of these rules.
    """
    cues_df = with_cues(df, text_col, word_list)
    if full_rules:
        cues_df = with_phrase_cues(cues_df)
    # Round so that cancelling valences sum to exactly 0, or punctuation would amplify float error.
    summed_df = with_columns_once(
        cues_df,
        _sum=F.round(F.expr(_VALENCE_SUM), 9),
        _gain=_punctuation_emphasis(text_col),
    )
    raw_score = "IF(_sum = 0, 0D, _sum + signum(_sum) * _gain)"
    score = F.expr(
        f"round({raw_score} / sqrt(pow({raw_score}, 2) + {NORMALISATION_ALPHA}), {SCORE_DECIMALS})"
    )
    return (
        summed_df.withColumn("compound_score", score)
        .withColumn("sentiment_category", sentiment_category("compound_score"))
        .drop(*CUE_COLUMNS, "_but", "_sum", "_gain")
    )


def sentiment_category(
    score_col: str, negative_threshold: float = -0.05, positive_threshold: float = 0.05
) -> Column:
    """Map a score to its sentiment label; a score equal to a threshold is not neutral."""
    score = F.col(score_col)
    return (
        F.when(score <= negative_threshold, NEGATIVE)
        .when(score >= positive_threshold, POSITIVE)
        .otherwise(NEUTRAL)
    )


def is_negative() -> Column:
    """Return a predicate that matches rows with negative sentiment."""
    return F.col("sentiment_category") == NEGATIVE


def score_sum() -> Column:
    """Return an aggregate that sums scores as fixed-point integers, exact in any row order."""
    return F.expr(f"sum(CAST(rint(compound_score * {10**SCORE_DECIMALS}) AS bigint))")


def mean_from_score_sum(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores, given their fixed-point ``score_sum`` as ``total``."""
    return total / (count * 10**SCORE_DECIMALS)


def mean_score() -> Column:
    """Return an aggregate expression for the mean score."""
    return mean_from_score_sum(score_sum(), F.count("compound_score"))


def _punctuation_emphasis(text_col: str) -> Column:
    def count_marks(mark: str, max_count: int) -> str:
        return f"(size(split({sql_name(text_col)}, r'\\{mark}', {max_count + 1})) - 1)"

    question_count = count_marks("?", len(QUESTION_MARK_INCREMENTS) - 1)
    question_increment = (
        f"array({sql_doubles(QUESTION_MARK_INCREMENTS)})[{question_count}]"
    )
    return F.expr(
        f"{EXCLAMATION_GAIN}D * {count_marks('!', MAX_EXCLAMATIONS)} + {question_increment}"
    )
