"""Exact-size random splits that depend only on the seed and the keys.

Rows are assigned to splits in the hash order of their unique key, without being sorted or shuffled:
the boundary hashes are found by counting hash prefixes, and each row's hash is then compared with
them. ``randomSplit``, in contrast, gives approximate sizes that change with the partitioning.
"""

import math
from bisect import bisect_right
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.functions.numeric import indicator
from tetralens.functions.quoting import sql_name

# Each counting pass resolves this many bits of a boundary, so it collects at most 2**10 rows.
_BITS_PER_PASS = 10


def train_test_split(
    df: DataFrame, key: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add ``subset``: ``test`` for exactly ceil(n * test_share) rows and ``train`` for the rest."""
    if not 0 < test_share < 1:
        raise ValueError("test_share must lie between 0 and 1")
    split_index = _split_index(
        df, key, seed, lambda n: [math.ceil(n * Fraction(str(test_share)))]
    )
    return df.withColumn("subset", F.when(split_index == 0, "test").otherwise("train"))


def with_folds(df: DataFrame, key: str, num_folds: int, seed: int = 42) -> DataFrame:
    """Add a 1-based ``fold`` column; fold sizes differ by at most one row, larger folds first."""
    if num_folds < 2:
        raise ValueError("There must be at least two folds")

    def get_offsets(n: int) -> list[int]:
        return [
            fold * (n // num_folds) + min(fold, n % num_folds)
            for fold in range(1, num_folds)
        ]

    return df.withColumn("fold", _split_index(df, key, seed, get_offsets) + 1)


def _split_index(
    df: DataFrame, key: str, seed: int, get_offsets: Callable[[int], list[int]]
) -> Column:
    """Return each row's 0-based split index.

    ``get_offsets`` maps the row count to the start offset of each split after the first.
    """
    # xxhash64 maps distinct integers to distinct hashes, so integer keys never collide.
    key_hash = F.xxhash64(F.lit(seed), sql_name(key))
    hashes = df.select(key_hash.alias("ticket"))
    shift = 64 - _BITS_PER_PASS
    counts = _count_by_prefix(hashes, shift)
    total = sum(counts.values())
    split_index = F.lit(0)
    for offset in get_offsets(total):
        if offset < total:
            split_index += indicator(
                key_hash >= _find_split_boundary(hashes, counts, shift, offset)
            )
    return split_index


def _find_split_boundary(
    hashes: DataFrame, counts: dict[int, int], shift: int, offset: int
) -> int:
    """Return a boundary value with exactly ``offset`` of the counted hashes below it."""
    prefixes = sorted(counts)
    bucket_starts = [0, *accumulate(counts[prefix] for prefix in prefixes)]
    index = bisect_right(bucket_starts, offset) - 1
    prefix = prefixes[index]
    offset_in_bucket = offset - bucket_starts[index]
    if offset_in_bucket == 0 or shift == 0:
        return prefix << shift
    next_shift = max(shift - _BITS_PER_PASS, 0)
    bucket_df = hashes.where(F.shiftright("ticket", shift) == prefix)
    return _find_split_boundary(
        hashes, _count_by_prefix(bucket_df, next_shift), next_shift, offset_in_bucket
    )


def _count_by_prefix(hashes: DataFrame, shift: int) -> dict[int, int]:
    return dict(hashes.groupBy(F.shiftright("ticket", shift)).count().collect())
