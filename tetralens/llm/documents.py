"""Document keys, and joins that attach results to documents without shuffling every text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.operators.frames import estimate_size_bytes

DOC_KEY_SCHEMA = "doc struct<id: bigint, text_hash: bigint>"

# Maximum number of rows in the broadcast bitmap. Each row is one 64-bit word.
BITMAP_WORDS = 2**18

_MAX_DOC_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Return the join key ``doc``, which distinguishes texts even with null or duplicate ids.

    Rows with the same id and text are treated as one document. Null ids sort last.
    """
    non_null_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64("text").alias("text_hash")
    ).alias("doc")


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each document, wrapped in the struct ``row``, to the materialized ``results``."""
    return sparse_left_join(
        docs.select(F.struct("*").alias("row"), doc_key()), results, "doc"
    )


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key is in the materialized ``rejected`` table, keeping all columns."""
    rejected_keys = rejected.select("doc", F.lit(True).alias("rejected")).distinct()
    return (
        join_doc_results(docs, rejected_keys).where("rejected IS NULL").select("row.*")
    )


def sparse_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join wide rows to a materialized lookup table that matches few of them.

    Rows ruled out by a bitmap filter bypass the shuffle. This costs a second scan, so a table with
    too many keys for the bitmap falls back to a regular join. Both sides are plain scans, which
    lets adaptive query execution split skewed keys.
    """
    if _saturates_bitmap(lookup_df):
        return rows.join(lookup_df, key, "left")
    flagged = _flag_candidate_matches(rows, lookup_df, key)
    joined = flagged.where("_possible").join(lookup_df, key, "left")
    return joined.unionByName(flagged.where("NOT _possible"), True).drop("_possible")


def prefilter_by_key(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in the materialized lookup table, without shuffling them.

    The result includes every matching row and may include false positives.
    """
    if _saturates_bitmap(lookup_df):
        return rows
    return (
        _flag_candidate_matches(rows, lookup_df, key)
        .where("_possible")
        .drop("_possible")
    )


def _saturates_bitmap(lookup_df: DataFrame) -> bool:
    """Return whether most rows would pass the bitmap filter. Small tables skip the row count."""
    n_bits = 64 * BITMAP_WORDS
    return estimate_size_bytes(lookup_df) > n_bits and lookup_df.count() > n_bits


def _flag_candidate_matches(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Flag possible matches using a fixed-size bitmap of key hashes.

    False positives increase as the bitmap fills up, but there are no false negatives.
    """
    word_index = F.expr(f"pmod(shiftright(xxhash64({key}), 6), {BITMAP_WORDS})").alias(
        "_word"
    )
    bit_index = f"int(xxhash64({key}) & 63)"
    bitmap = lookup_df.groupBy(word_index).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits")
    )
    return (
        rows.select("*", word_index)
        .join(F.broadcast(bitmap), "_word", "left")
        .withColumn("_possible", F.expr(f"bit_get(_bits, {bit_index}) <=> 1"))
        .drop("_word", "_bits")
    )
