"""Term frequency statistics for reviews. A term is a clean token of two or more characters."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.operators.frames import with_columns_once
from tetralens.operators.ordering import with_row_numbers
from tetralens.operators.ranking import top_k_per_group
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

_TERMS = "filter(clean_tokens, token -> length(token) > 1)"


@dataclass(frozen=True)
class Corpus:
    """Bag-of-words term counts per review and their vocabulary, backed by materialized tables."""

    term_counts: DataFrame
    terms: DataFrame

    def vocabulary(self) -> DataFrame:
        """Return ``term, term_index, doc_count, total_count``, 0-indexed in code point order."""
        numbered_df = with_row_numbers(self.terms, ["term"], "term_no")
        return numbered_df.selectExpr(
            "term", "term_no - 1 AS term_index", "doc_count", "total_count"
        )

    def term_matrix(self) -> DataFrame:
        """Return the sparse document-term matrix as ``review_id, term, term_count``."""
        matrix_df = lookup_join(self.term_counts, self.terms.select("term"), ["term"])
        return matrix_df.select("review_id", "term", "term_count")


def build_corpus(
    cleaned_df: DataFrame, min_docs: int = 2, max_doc_fraction: float = 0.95
) -> Corpus:
    """Count terms and filter the vocabulary by document frequency.

    A term is kept if it occurs in at least ``min_docs`` reviews and at most ``max_doc_fraction`` of
    all reviews.
    """
    bag_of_words_df = materialize(_count_terms_per_review(cleaned_df))
    term_counts_df = bag_of_words_df.selectExpr("review_id", "inline(bag)")
    terms_df = (
        term_counts_df.groupBy("term")
        .agg(F.count("*").alias("doc_count"), F.sum("term_count").alias("total_count"))
        .where(
            F.col("doc_count").between(
                min_docs, max_doc_fraction * bag_of_words_df.count()
            )
        )
    )
    return Corpus(term_counts_df, materialize(terms_df))


def find_collocations(cleaned_df: DataFrame, min_docs: int = 2) -> DataFrame:
    """Return the bigrams that occur in at least ``min_docs`` reviews.

    ``pmi`` is the pointwise mutual information: log2 of the ratio of a bigram's observed frequency
    to its expected frequency if the two terms were independent.
    """
    bigrams_sql = (
        "slice(arrays_zip(array_prepend(_terms, ''), _terms), 2, size(_terms) - 1)"
    )
    bigrams_df = materialize(
        with_columns_once(cleaned_df, _terms=F.expr(_TERMS))
        .where("size(_terms) > 1")
        .selectExpr("review_id", f"inline({bigrams_sql}) AS (first_term, second_term)")
        .groupBy("first_term", "second_term")
        .agg(
            F.count_distinct("review_id").alias("doc_count"),
            F.count("*").alias("pair_count"),
        )
    )
    (total_bigrams,) = bigrams_df.selectExpr("zeroifnull(sum(pair_count))").first()
    frequent_df = bigrams_df.where(F.col("doc_count") >= min_docs)
    for term_col in ("first_term", "second_term"):
        marginals_df = bigrams_df.groupBy(term_col).agg(
            F.sum("pair_count").alias(f"{term_col}_uses")
        )
        frequent_df = lookup_join(
            frequent_df, marginals_df, [term_col], keys_like=bigrams_df
        )
    pmi_sql = f"round(log2(pair_count * {total_bigrams}D / first_term_uses / second_term_uses), 6) AS pmi"
    return frequent_df.selectExpr(*bigrams_df.columns, pmi_sql)


def top_terms_per_restaurant(cleaned_df: DataFrame, k: int = 8) -> DataFrame:
    """Return each restaurant's top ``k`` terms by document frequency in the given reviews."""
    counts_df = (
        cleaned_df.where("restaurant IS NOT NULL")
        .selectExpr("restaurant", f"explode(array_distinct({_TERMS})) AS term")
        .groupBy("restaurant", "term")
        .agg(F.count("*").alias("review_count"))
    )
    top_terms_df = top_k_per_group(
        counts_df, ["restaurant"], "review_count", ["term"], k, "term_rank"
    )
    return top_terms_df.select("restaurant", "term_rank", "term", "review_count")


def find_frequent_tokens(
    cleaned_df: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return stop word candidates: tokens that account for at least ``share`` of all tokens.

    Uses a single pass with a fixed-size frequent-items sketch to avoid shuffling the vocabulary.
    Estimated shares are accurate to within ``error``: there are no false negatives, and no token
    with a true share below ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    threshold = share - error / 2
    # A sketch that tracks m items has a count error below 3 / m of the total.
    sketch_sql = (
        f"approx_top_k(token, {math.ceil(1 / (share - error))}, {math.ceil(6 / error)})"
    )
    return (
        cleaned_df.selectExpr("explode(clean_tokens) AS token")
        .selectExpr("count(*) AS total", f"{sketch_sql} AS frequent")
        .selectExpr("total", "inline(frequent) AS (term, approx_count)")
        .where(F.col("approx_count") >= threshold * F.col("total"))
        .drop("total")
    )


def _count_terms_per_review(cleaned_df: DataFrame) -> DataFrame:
    """Count each review's terms by run-length encoding its sorted terms, to avoid a shuffle."""
    run_starts_sql = """array_compact(
        transform(_sorted, (term, i) -> IF(term = get(_sorted, i - 1), NULL, i)))"""
    term_counts_sql = """transform(_starts, (start, run) -> struct(
        _sorted[start] AS term,
        coalesce(get(_starts, run + 1), size(_sorted)) - start AS term_count))"""
    sorted_terms_df = with_columns_once(
        cleaned_df, _sorted=F.expr(f"sort_array({_TERMS})")
    )
    run_starts_df = with_columns_once(sorted_terms_df, _starts=F.expr(run_starts_sql))
    return run_starts_df.selectExpr("review_id", f"{term_counts_sql} AS bag")
