"""Review reports that run on a directory containing the ``reviews`` and ``word_list`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.functions.text import tokenize
from tetralens.operators.frames import preview, ensure_parallelism
from tetralens.reviews import aspects, restaurants, terms
from tetralens.reviews.cleaning import lemmatize, remove_stopwords, with_clean_tokens
from tetralens.reviews.schema import REVIEW_COLUMNS, WORD_LIST_COLUMNS
from tetralens.reviews.sentiment import NEGATIVE, POSITIVE, with_sentiment
from tetralens.reviews.topics import fit_topics
from tetralens.sources.tables import read_table

_SCORE_COLUMNS = ("review_id", "compound_score", "sentiment_category")


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reviews."""
    return preview(read_table(spark, data_dir, "reviews", REVIEW_COLUMNS), "review_id")


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment score and category."""
    return _load_scored_reviews(spark, data_dir).select(*_SCORE_COLUMNS)


def review_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment with the idiom and other phrase rules enabled."""
    return _load_scored_reviews(spark, data_dir, full_rules=True).select(
        *_SCORE_COLUMNS
    )


def sentiment_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by mean review sentiment."""
    return restaurants.sentiment_ranking(_load_scored_reviews(spark, data_dir))


def sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each restaurant's negative, neutral and positive reviews."""
    return restaurants.sentiment_crosstab(_load_scored_reviews(spark, data_dir))


def negative_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the negative reviews of ``OWN_RESTAURANT`` as numbered complaints."""
    return restaurants.list_negative_reviews(_load_scored_reviews(spark, data_dir))


def review_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review lowercased, without punctuation or stop words, with nouns lemmatized."""
    return _load_cleaned_reviews(spark, data_dir).select(
        "review_id", "token_count", "clean_review"
    )


def review_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens after each cleaning step, for tuning stop words and lemmas."""
    reviews_df, word_list = _read_inputs(spark, data_dir)
    joined_tokens = F.array_join("tokens", " ")
    steps_df = reviews_df.select("review_id", tokenize("review").alias("tokens"))
    steps_df = remove_stopwords(
        steps_df.withColumn("tokenized", joined_tokens), "tokens", word_list
    )
    steps_df = lemmatize(
        steps_df.withColumn("without_stopwords", joined_tokens), "tokens", word_list
    )
    return steps_df.withColumn("lemmatized", joined_tokens).drop("tokens")


def review_aspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each review's service, food and value keywords."""
    counts_df = aspects.with_aspect_counts(_load_cleaned_reviews(spark, data_dir))
    return counts_df.select(
        "review_id", "restaurant", *[aspect.column for aspect in aspects.ASPECTS]
    )


def aspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword mentions per restaurant, with one column per aspect."""
    return aspects.summarize_aspect_mentions(review_aspect_counts(spark, data_dir))


def aspect_mentions_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword mentions in long format, with one row per restaurant and aspect."""
    return aspects.unpivot_mentions(aspect_summary(spark, data_dir))


def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's mean sentiment per aspect with the market average."""
    counts_df = aspects.with_aspect_counts(
        _load_scored_cleaned_reviews(spark, data_dir)
    )
    return aspects.aspect_sentiment(counts_df)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's top eight terms by document frequency in its negative reviews."""
    return terms.top_terms_per_restaurant(
        _load_reviews_in_category(spark, data_dir, NEGATIVE)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words estimated to account for at least 0.5% of all clean tokens."""
    return terms.find_frequent_tokens(_load_cleaned_reviews(spark, data_dir))


def positive_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of the positive reviews, excluding very rare and very common terms."""
    return _build_positive_corpus(spark, data_dir).vocabulary()


def positive_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse document-term matrix of the positive reviews."""
    return _build_positive_corpus(spark, data_dir).term_matrix()


def positive_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams in the positive reviews, with their pointwise mutual information."""
    return terms.find_collocations(_load_reviews_in_category(spark, data_dir, POSITIVE))


def positive_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight words by weight for each of three topics in the positive reviews."""
    return fit_topics(_build_positive_corpus(spark, data_dir)).top_words()


def review_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positive review's distribution over the three topics."""
    return fit_topics(_build_positive_corpus(spark, data_dir)).document_mix()


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    reviews_df = ensure_parallelism(
        read_table(spark, data_dir, "reviews", REVIEW_COLUMNS)
    )
    return reviews_df, read_table(spark, data_dir, "word_list", WORD_LIST_COLUMNS)


def _load_scored_reviews(
    spark: SparkSession, data_dir: str, full_rules: bool = False
) -> DataFrame:
    reviews_df, word_list = _read_inputs(spark, data_dir)
    return with_sentiment(reviews_df, "review", word_list, full_rules)


def _load_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews_df, word_list = _read_inputs(spark, data_dir)
    return with_clean_tokens(reviews_df, "review", word_list)


def _load_scored_cleaned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews_df, word_list = _read_inputs(spark, data_dir)
    return with_clean_tokens(
        with_sentiment(reviews_df, "review", word_list), "review", word_list
    )


def _load_reviews_in_category(
    spark: SparkSession, data_dir: str, category: str
) -> DataFrame:
    return _load_scored_cleaned_reviews(spark, data_dir).where(
        F.col("sentiment_category") == category
    )


def _build_positive_corpus(spark: SparkSession, data_dir: str) -> terms.Corpus:
    return terms.build_corpus(_load_reviews_in_category(spark, data_dir, POSITIVE))
