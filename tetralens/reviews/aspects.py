"""Keyword-based detection of the business aspects mentioned in reviews."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.functions.text import count_keywords
from tetralens.reviews.restaurants import group_by_restaurant
from tetralens.reviews.sentiment import is_negative, mean_from_score_sum, score_sum
from tetralens.sources.scratch import materialize


class Aspect(NamedTuple):
    """A business aspect, with its report label, count column name and keywords."""

    label: str
    column: str
    keywords: Sequence[str]


# Tracked aspects and their keywords. "fresh" never matches by default because it is a stop word.
ASPECTS = (
    Aspect(
        "Service / Logistics",
        "service_mentions",
        (
            "staff",
            "friendly",
            "wait",
            "service",
            "time",
            "line",
            "quick",
            "fast",
            "slow",
        ),
    ),
    Aspect(
        "Food Quality / Menu",
        "food_mentions",
        (
            "flavor",
            "spicy",
            "fresh",
            "portion",
            "sauce",
            "tuna",
            "rice",
            "delicious",
            "sweet",
        ),
    ),
    Aspect(
        "Value / Price",
        "value_mentions",
        ("price", "expensive", "worth", "cost", "deal", "cheap", "money"),
    ),
)


def with_aspect_counts(
    cleaned_df: DataFrame, aspects: Sequence[Aspect] = ASPECTS
) -> DataFrame:
    """Add one column per aspect, counting its keyword matches in ``clean_tokens``."""
    return cleaned_df.withColumns(
        {
            aspect.column: count_keywords("clean_tokens", aspect.keywords)
            for aspect in aspects
        }
    )


def mention_totals(aspects: Sequence[Aspect] = ASPECTS) -> list[Column]:
    """Return aggregate expressions that sum each aspect's count column."""
    return [F.sum(aspect.column).alias(aspect.column) for aspect in aspects]


def summarize_aspect_mentions(
    counts_df: DataFrame, aspects: Sequence[Aspect] = ASPECTS
) -> DataFrame:
    """Return total mentions per restaurant, with one column per aspect."""
    return group_by_restaurant(counts_df).agg(*mention_totals(aspects))


def unpivot_mentions(
    summary_df: DataFrame, aspects: Sequence[Aspect] = ASPECTS
) -> DataFrame:
    """Unpivot the summary to one row per restaurant and aspect for charting, including zeros."""
    return _unpivot_aspects(summary_df, ["restaurant"], aspects, "total_mentions")


def aspect_sentiment(
    counts_df: DataFrame, aspects: Sequence[Aspect] = ASPECTS
) -> DataFrame:
    """Return the mean score of reviews mentioning each aspect, per restaurant and market-wide."""
    id_cols = ["restaurant", "compound_score", "sentiment_category"]
    totals_df = materialize(
        _unpivot_aspects(
            counts_df.where("restaurant IS NOT NULL"), id_cols, aspects, "mentions"
        )
        .where("mentions > 0")
        .groupBy("restaurant", "business_aspect")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(is_negative()).alias("negative_reviews"),
            score_sum().alias("score_sum"),
        )
    )
    market_scores_df = totals_df.groupBy("business_aspect").agg(
        mean_from_score_sum(F.sum("score_sum"), F.sum("review_count")).alias(
            "market_score"
        )
    )
    return totals_df.join(F.broadcast(market_scores_df), "business_aspect").select(
        "restaurant",
        "business_aspect",
        "review_count",
        "negative_reviews",
        mean_from_score_sum(F.col("score_sum"), F.col("review_count")).alias(
            "avg_score"
        ),
        "market_score",
    )


def _unpivot_aspects(
    wide_df: DataFrame, id_cols: list[str], aspects: Sequence[Aspect], value_col: str
) -> DataFrame:
    count_cols = [F.col(aspect.column).alias(aspect.label) for aspect in aspects]
    return wide_df.unpivot(id_cols, count_cols, "business_aspect", value_col)
