"""Text normalisation for term counting and modelling."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.functions.text import tokenize
from tetralens.operators.dictionary import with_dictionary_entries
from tetralens.operators.frames import create_literal_df, with_columns_once

# Words that appear in nearly every review in this market and so have no discriminative value.
DOMAIN_STOPWORDS = (
    "poke",
    "bowl",
    "food",
    "restaurant",
    "aloha",
    "paradise",
    "island",
    "fresh",
)


def with_clean_tokens(
    df: DataFrame,
    text_col: str,
    word_list: DataFrame,
    extra_stopwords: Collection[str] = DOMAIN_STOPWORDS,
) -> DataFrame:
    """Add ``token_count``, ``clean_tokens`` and ``clean_review`` (the space-joined clean tokens).

    Stop words are removed before lemmatization, so "bowls" is kept as "bowl" even though "bowl" is
    a stop word. Token order and duplicates are preserved.
    """
    tokenized_df = with_columns_once(df, clean_tokens=tokenize(text_col))
    counted_df = tokenized_df.withColumn("token_count", F.size("clean_tokens"))
    stopwords_df = _build_stopword_replacements(word_list, extra_stopwords)
    non_stopwords_df = word_list.where(
        ~F.col("is_stopword") & ~F.col("word").isin(*extra_stopwords)
    )
    cleaned_df = _replace_tokens(
        counted_df,
        "clean_tokens",
        stopwords_df.union(_build_lemma_replacements(non_stopwords_df)),
    )
    return cleaned_df.withColumn("clean_review", F.array_join("clean_tokens", " "))


def remove_stopwords(
    df: DataFrame,
    tokens_col: str,
    word_list: DataFrame,
    extra: Collection[str] = DOMAIN_STOPWORDS,
) -> DataFrame:
    """Remove stop words from a token array, preserving order and duplicates."""
    return _replace_tokens(
        df, tokens_col, _build_stopword_replacements(word_list, extra)
    )


def lemmatize(df: DataFrame, tokens_col: str, word_list: DataFrame) -> DataFrame:
    """Replace each token with its lemma, if it has one. Replacement is not recursive."""
    return _replace_tokens(df, tokens_col, _build_lemma_replacements(word_list))


def _build_stopword_replacements(
    word_list: DataFrame, extra: Collection[str]
) -> DataFrame:
    base_df = word_list.where(
        F.col("is_stopword") & ~F.col("word").isin(*extra)
    ).select("word")
    extra_df = create_literal_df(
        word_list.sparkSession, [(word,) for word in set(extra)], "word string"
    )
    return base_df.union(extra_df).selectExpr("word", "'' AS replacement")


def _build_lemma_replacements(word_list: DataFrame) -> DataFrame:
    return word_list.where("lemma != ''").selectExpr("word", "lemma AS replacement")


def _replace_tokens(
    df: DataFrame, tokens_col: str, replacements_df: DataFrame
) -> DataFrame:
    """Replace tokens using a lookup table; an empty replacement removes the token."""
    replace_sql = f"zip_with(`{tokens_col}`, _entries, (word, entry) -> coalesce(entry.replacement, word))"
    with_entries_df = with_dictionary_entries(
        df, tokens_col, replacements_df, "_entries"
    )
    updated_tokens = F.expr(f"array_remove({replace_sql}, '')")
    return with_columns_once(with_entries_df, **{tokens_col: updated_tokens}).drop(
        "_entries"
    )
