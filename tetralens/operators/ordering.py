"""Row numbers, running sums and lead/lag values for groups of any size.

A window function processes each group in a single task. These operators range-partition the rows
instead (``_slice`` is the partition ID), run windows within each partition, and carry over a small
summary of the preceding partitions, so a group can be as large as the table. The partitions are
materialized as buckets, so the rows are shuffled only once.

The sort order must be total within a group: aggregate tied rows first, or add a tiebreaker key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralens.sources.scratch import materialize

NEIGHBOUR_BLOCK_ROWS = 10_000

_SLICE_GROUP_KEYS = ["_slice", "_group"]


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the bigint column ``name`` with consecutive row numbers from 1 within each ``by`` group."""
    if by:
        counted_df = with_running_sums(
            df.withColumn("_one", F.lit(1)), order, ["_one"], by
        )
        numbered_df = counted_df.withColumn(name, F.col("running__one"))
        return numbered_df.drop("_one", "running__one", "total__one")
    # A single group needs no window over the rows: the row IDs (`_seat`) are consecutive within a
    # partition, so adding one offset per partition is enough.
    sorted_df = materialize(_range_partition_and_sort(df, order, by))
    partition_stats_df = sorted_df.groupBy(*_SLICE_GROUP_KEYS).agg(
        F.count("*").alias("_rows"), F.min("_seat").alias("_first")
    )
    offsets_df = partition_stats_df.select(
        *_SLICE_GROUP_KEYS,
        (_sum_preceding_partitions("_rows") - F.col("_first") + 1).alias("_shift"),
    )
    numbered_df = sorted_df.join(F.broadcast(offsets_df), _SLICE_GROUP_KEYS).withColumn(
        name, F.expr("_seat + _shift")
    )
    return numbered_df.drop(*_SLICE_GROUP_KEYS, "_seat", "_shift")


def with_running_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>``, the inclusive cumulative sum, and ``total_<c>`` for each column.

    Both are computed per ``by`` group.
    """
    sorted_df = materialize(
        _range_partition_and_sort(df, order, by), bucket_by="_slice"
    )
    window = Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy("_seat")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = {
        f"running_{name}": F.sum(name).over(running_window)
        + F.zeroifnull(f"_earlier_{name}")
        for name in columns
    }
    totals = {
        f"total_{name}": F.coalesce(f"_total_{name}", F.sum(name).over(full_window))
        for name in columns
    }
    boundary_sums_df = _compute_boundary_sums(sorted_df, columns)
    result_df = sorted_df.join(
        F.broadcast(boundary_sums_df), _SLICE_GROUP_KEYS, "left"
    ).withColumns(running_sums | totals)
    return result_df.drop("_seat", *boundary_sums_df.columns)


def with_offset_values(
    numbered_df: DataFrame,
    row_number: str,
    value: Column,
    offsets: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``offsets``, holding ``value`` from the row at that offset.

    Positive offsets lead and negative offsets lag; a position outside the group gives null.
    ``row_number`` must be consecutive within each group. Rows are split into fixed-size blocks, and
    those near a block boundary are replicated to the adjacent block.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    block_size = max(NEIGHBOUR_BLOCK_ROWS, max_offset)
    block_ids_sql = f"sequence(({row_number} - {max_offset}) DIV {block_size}, ({row_number} + {max_offset}) DIV {block_size})"
    block_window = Window.partitionBy(*by, "_block").orderBy(row_number)
    return (
        numbered_df.withColumns(
            {"_value": value, "_block": F.explode(F.expr(block_ids_sql))}
        )
        .withColumns(
            {
                name: F.lead("_value", offset).over(block_window)
                for name, offset in offsets.items()
            }
        )
        .where(f"_block = {row_number} DIV {block_size}")
        .drop("_value", "_block")
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, adding partition ID, row ID and group key columns.

    Callers must materialize the result: range bounds are sampled and would differ if recomputed.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_seat": F.monotonically_increasing_id(),
        # Struct equality is null-safe, so null keys form a group like any other key.
        "_group": F.struct(*by) if by else F.lit(0),
    }
    return sorted_df.withColumns(position_columns)


def _compute_boundary_sums(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute sums for groups that cross a partition boundary (at most two rows per partition)."""
    group_window = Window.partitionBy("_group")
    partial_sums_df = rows.groupBy(*_SLICE_GROUP_KEYS).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    sums_df = partial_sums_df.select(
        *_SLICE_GROUP_KEYS,
        *[
            _sum_preceding_partitions(name).alias(f"_earlier_{name}")
            for name in columns
        ],
        *[F.sum(name).over(group_window).alias(f"_total_{name}") for name in columns],
        F.count("*").over(group_window).alias("_slices"),
    )
    return sums_df.where("_slices > 1").drop("_slices")


def _sum_preceding_partitions(column: str) -> Column:
    window = Window.partitionBy("_group").orderBy("_slice")
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
