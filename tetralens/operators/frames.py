"""Helpers for creating, sizing and inspecting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as labels or fitted parameters.

    Converting through Arrow avoids starting a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``allow_missing``."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each exactly once per row.

    The optimizer inlines a regular column's expression into the filters and lambdas that reference
    it, where it is re-evaluated (once per element in a lambda). A generator prevents this inlining.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    replaced_columns = [df[name] for name in columns if name in df.columns]
    result_df = df.select("*", F.inline(F.array(columns_struct)))
    return result_df.drop(*replaced_columns) if replaced_columns else result_df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless already well distributed.

    A batch DataFrame is repartitioned if it has fewer partitions than cores, as with an
    unsplittable file, or fewer row groups than cores, which leaves some scan partitions empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    if (
        estimate_size_bytes(df) > num_cores * ROW_GROUP_BYTES
        and df.rdd.getNumPartitions() >= num_cores
    ):
        return df
    return df.repartition(num_cores)


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Return all rows, or None if there are more than ``max_rows``. Fetches at most one extra row."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def preview(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, since a DataFrame has no inherent order."""
    return df.orderBy(F.asc_nulls_last(order)).limit(n)
