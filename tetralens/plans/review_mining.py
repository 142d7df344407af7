"""End-to-end text mining job for restaurant reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.operators.frames import ensure_parallelism
from tetralens.reviews import aspects, restaurants
from tetralens.reviews.cleaning import with_clean_tokens
from tetralens.reviews.schema import REVIEW_COLUMNS
from tetralens.reviews.sentiment import POSITIVE, with_sentiment
from tetralens.reviews.terms import build_corpus
from tetralens.reviews.topics import fit_topics
from tetralens.session import run_concurrently
from tetralens.sources.csv_files import read_typed
from tetralens.sources.tables import ResultFolder


def run_review_mining(
    spark: SparkSession,
    reviews_csv: str,
    output: str,
    word_list: DataFrame,
    restaurant: str = restaurants.OWN_RESTAURANT,
) -> DataFrame:
    """Score, clean and aggregate reviews, and return one row per restaurant.

    Writes ``scored_reviews``, ``complaints`` for the given restaurant, ``topic_words`` for the
    positive reviews, ``aspect_mentions`` and the returned ``restaurant_summary``. If the file has
    no ``review_id`` column, row numbers are used as ids. Malformed rows go to ``rejected_rows``.
    """
    results = ResultFolder(spark, output)
    parsed = read_typed(spark, reviews_csv, REVIEW_COLUMNS, key="review_id")
    results.write("rejected_rows", parsed.rejects)
    reviews = ensure_parallelism(parsed.rows)
    cleaned = with_clean_tokens(
        with_sentiment(reviews, "review", word_list), "review", word_list
    )
    scored = results.write("scored_reviews", aspects.with_aspect_counts(cleaned))

    def write_summary() -> DataFrame:
        totals = restaurants.group_by_restaurant(scored).agg(
            *restaurants.score_summary(),
            *restaurants.category_counts(),
            *aspects.mention_totals()
        )
        summary = results.write("restaurant_summary", totals)
        results.write("aspect_mentions", aspects.unpivot_mentions(summary))
        return summary

    def write_complaints() -> DataFrame:
        return results.write(
            "complaints", restaurants.list_negative_reviews(scored, restaurant)
        )

    def write_topics() -> DataFrame:
        corpus = build_corpus(scored.where(F.col("sentiment_category") == POSITIVE))
        return results.write("topic_words", fit_topics(corpus).top_words())

    return run_concurrently(spark, [write_summary, write_complaints, write_topics])[0]
