"""Row hashing for comparing rows without shuffling large text columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tetralens.functions.quoting import sql_name


def row_fingerprint(columns: Iterable[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the given columns as two 64-bit columns.

    Use them together with the row's ID. Even with a trillion versions of one ID, the probability
    of any hash collision is about 1e-15.
    """
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(sql_name, columns))
    return {
        f"_fingerprint_{salt}": F.expr(f"xxhash64({salt}, {hash_args})")
        for salt in (1, 2)
    }
