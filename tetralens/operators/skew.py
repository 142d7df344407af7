"""Hot key detection and salted joins for skewed data."""

from collections import deque
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.operators.frames import estimate_size_bytes

# Tables and keys below these thresholds are too small to overload a task.
SMALL_TABLE_BYTES = 10 * 2**20
MIN_HOT_ROWS = 100_000

# Expected number of sampled rows for a key with MIN_HOT_ROWS rows; sets the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 200
_MAX_HOT_KEYS = 10_000

# Cache the hot keys of recent inputs, so that a loop over one table samples it only once.
_hot_key_cache: deque[tuple[tuple, list[int]]] = deque(maxlen=64)


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys that would each fill over half a shuffle partition, or None.

    Hot keys are estimated from a sketch of a sample. They only affect partitioning, so a
    misclassified key costs time but never changes a result.
    """
    size_bytes = estimate_size_bytes(rows)
    if size_bytes <= SMALL_TABLE_BYTES:
        return None
    max_keys = min(2 * _get_shuffle_partitions(rows), _MAX_HOT_KEYS)
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = rows.selectExpr(f"{key_hash} AS key")
    cache_key = (hashes.semanticHash(), size_bytes, max_keys)
    hot_keys = dict(_hot_key_cache.copy()).get(cache_key)
    if hot_keys is None:
        hot_keys = _frequent_keys(hashes, max_keys)
        _hot_key_cache.append((cache_key, hot_keys))
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_keys)
    return F.expr(f"{key_hash} IN ({hot_keys_sql})") if hot_keys else None


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have one row per key and matching key types.

    If the lookup table is too large to broadcast, hot keys are salted to spread their rows across
    all tasks, and only their lookup rows are replicated. The salt is a hash of the row, so it is
    deterministic across task retries. Identical rows get the same salt, so aggregate them first.
    If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``keys_like`` to use for hot
    key detection.

    Adaptive query execution also splits skewed keys, but not when a join side comes directly from
    an aggregation, as most lookup tables do.
    """
    is_hot = None
    if (
        estimate_size_bytes(lookup_df)
        > lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        is_hot = build_hot_key_predicate(rows if keys_like is None else keys_like, keys)
    if is_hot is None:
        return rows.join(lookup_df, list(keys), how)
    num_salts = F.when(is_hot, 4 * _get_shuffle_partitions(rows)).otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash("*"), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _frequent_keys(hashes: DataFrame, most: int) -> list[int]:
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / MIN_HOT_ROWS)
    sketch = f"approx_top_k(key, {most}, {20 * most})"
    sample_size, top_keys = (
        hashes.sample(fraction, seed=0).selectExpr("count(*)", sketch).first()
    )
    threshold = max(MIN_HOT_ROWS * fraction, sample_size / most)
    return [key for key, count in top_keys if count > threshold]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
