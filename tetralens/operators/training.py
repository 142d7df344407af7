"""Deterministic partitioning of training data for MLlib's iterative algorithms."""

import math

from pyspark.sql import DataFrame

from tetralens.sources.scratch import checkpoint

# Every training iteration incurs per-task overhead, so prefer larger partitions to more of them.
# Each step is (target rows per partition, maximum number of partitions at that size).
_PARTITION_STEPS = ((1_500, 8), (25_000, 512), (500_000, math.inf))


class EmptyTrainingSetError(ValueError):
    """Raised when there are no rows to train on."""


def repartition_for_training(df: DataFrame, key: str) -> DataFrame:
    """Repartition, sort and checkpoint rows so that their layout depends only on their unique keys.

    MLlib seeds its sampling per partition. With a fixed layout, the same seed gives the same model
    regardless of input file layout, cluster configuration or task retries.
    """
    row_count = df.count()
    if not row_count:
        raise EmptyTrainingSetError("There are no usable rows to train on")
    num_partitions = max(
        min(math.ceil(row_count / size), limit) for size, limit in _PARTITION_STEPS
    )
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
