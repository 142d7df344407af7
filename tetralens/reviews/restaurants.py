"""Per-restaurant aggregations of scored reviews. Reviews with a null restaurant are excluded."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tetralens.operators.ordering import with_row_numbers
from tetralens.operators.ranking import with_rank_stats
from tetralens.reviews.sentiment import CATEGORIES, is_negative, mean_score
from tetralens.sources.scratch import materialize

# Default restaurant for the complaint list.
OWN_RESTAURANT = "Aloha Bowl"


def group_by_restaurant(reviews_df: DataFrame) -> GroupedData:
    """Group reviews by restaurant, excluding null restaurants."""
    return reviews_df.where("restaurant IS NOT NULL").groupBy("restaurant")


def score_summary() -> list[Column]:
    """Return aggregate expressions for ``review_count`` and ``avg_score``."""
    return [F.count("*").alias("review_count"), mean_score().alias("avg_score")]


def category_counts() -> list[Column]:
    """Return ``negative``, ``neutral`` and ``positive`` count aggregates, each 0 if none match."""
    category = F.col("sentiment_category")
    return [F.count_if(category == label).alias(label.lower()) for label in CATEGORIES]


def sentiment_ranking(scored_df: DataFrame) -> DataFrame:
    """Rank restaurants by descending mean score; means equal to nine decimals share a rank."""
    summary_df = group_by_restaurant(scored_df).agg(*score_summary())
    return (
        with_rank_stats(summary_df, F.round("avg_score", 9))
        .selectExpr(*summary_df.columns, "rows_above + 1 AS score_rank")
        .orderBy("score_rank", "restaurant")
    )


def sentiment_crosstab(scored_df: DataFrame) -> DataFrame:
    """Count each restaurant's reviews by sentiment category."""
    return group_by_restaurant(scored_df).agg(*category_counts())


def list_negative_reviews(
    scored_df: DataFrame, restaurant: str = OWN_RESTAURANT
) -> DataFrame:
    """Return one restaurant's negative reviews verbatim, numbered from 1 in review id order."""
    complaints_df = scored_df.where((F.col("restaurant") == restaurant) & is_negative())
    materialized_df = materialize(complaints_df.select("review_id", "review"))
    numbered_df = with_row_numbers(materialized_df, ["review_id"], "complaint_no")
    return numbered_df.select("complaint_no", "review_id", "review")
