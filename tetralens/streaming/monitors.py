"""Streaming monitors for reviews and rides that reuse the batch report logic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.causal.tips import CUTOFF, bin_means
from tetralens.reviews.restaurants import group_by_restaurant, score_summary
from tetralens.reviews.sentiment import is_negative, with_sentiment
from tetralens.streaming.job import StreamJob


def monitor_reviews(job: StreamJob, reviews: DataFrame, word_list: DataFrame) -> None:
    """Score incoming reviews into ``scored_reviews`` and maintain ``restaurant_sentiment``.

    Each negative review is also appended exactly once to ``complaints``. ``word_list`` may be of
    any size.
    """
    scored = job.relay_batches(
        "scored_reviews",
        reviews,
        lambda batch_df: with_sentiment(batch_df, "review", word_list),
    )
    restaurant_sentiment = group_by_restaurant(scored).agg(
        *score_summary(),
        F.count_if(is_negative()).alias("complaint_count"),
        F.max(F.when(is_negative(), F.col("review_id"))).alias("last_complaint_id"),
    )
    job.append("complaints", scored.where(is_negative()).drop("sentiment_category"))
    job.upsert("restaurant_sentiment", restaurant_sentiment, ["restaurant"])


def monitor_tips(job: StreamJob, rides: DataFrame, cutoff: float = CUTOFF) -> None:
    """Maintain ``tip_bins``: the mean tip share for each one-dollar bin around the cutoff."""
    job.upsert("tip_bins", bin_means(rides, cutoff), ["margin_r"])
