"""Look up each token of an array column in a dictionary table."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from tetralens.operators.frames import collect_if_small, with_columns_once
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

# A dictionary within both limits (at most 50 MB) is inlined in the query plan as a literal.
MAX_INLINE_WORDS = 200_000
MAX_INLINE_ENTRY_BYTES = 250


def with_dictionary_entries(
    df: DataFrame, tokens: str, dictionary_df: DataFrame, output: str
) -> DataFrame:
    """Add ``output``, an array with each token's dictionary row as a struct, or null if unmatched.

    ``dictionary_df`` must have a unique ``word`` column. If it is within the inline size limits, it
    becomes a literal hash table, which avoids exploding or shuffling the texts and supports
    streaming. Otherwise the tokens are exploded and joined, which a streaming query must do per
    micro-batch (``StreamJob.relay_batches``).
    """
    value_columns = [name for name in dictionary_df.columns if name != "word"]
    entries_df = dictionary_df.select("word", F.struct(*value_columns).alias("entry"))
    entry_json = F.expr("to_json(map(word, entry))")
    json_if_small = F.when(
        F.octet_length(entry_json) <= MAX_INLINE_ENTRY_BYTES, entry_json
    )
    hashed_entries = collect_if_small(
        entries_df.select(F.hash("word"), json_if_small), MAX_INLINE_WORDS
    )
    entry_type = entries_df.schema["entry"].dataType
    if hashed_entries is not None and all(
        json_object for _, json_object in hashed_entries
    ):
        return with_columns_once(
            df, **{output: _inline_lookup(tokens, hashed_entries, entry_type)}
        )
    return _lookup_via_join(df, tokens, entries_df, output)


def _inline_lookup(
    tokens: str, hashed_entries: list[Row], entry_type: DataType
) -> Column:
    """Look up tokens in a hash-bucketed array of small maps, since Spark map lookups are linear."""
    buckets: list[list[str]] = [[] for _ in range(len(hashed_entries) // 2 + 1)]
    for word_hash, json_object in hashed_entries:
        buckets[word_hash % len(buckets)].append(json_object[1:-1])
    buckets_json = (
        "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
    )
    hash_table = F.from_json(
        F.lit(buckets_json), ArrayType(MapType(StringType(), entry_type))
    )
    return F.transform(
        tokens, lambda word: hash_table[F.pmod(F.hash(word), len(buckets))][word]
    )


def _lookup_via_join(
    df: DataFrame, tokens: str, entries_df: DataFrame, output: str
) -> DataFrame:
    texts_df = materialize(df.withColumn("_text", F.monotonically_increasing_id()))
    words_df = texts_df.select("_text", F.posexplode(tokens).alias("place", "word"))
    text_entries_df = (
        lookup_join(words_df, entries_df, ["word"], "left")
        .groupBy("_text")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "entry")))["entry"].alias(
                output
            )
        )
    )
    joined_df = texts_df.join(text_entries_df, "_text", "left").drop("_text")
    return joined_df.withColumn(output, F.coalesce(output, F.array()))
