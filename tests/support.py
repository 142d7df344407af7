"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tetralens.classify.models import standard_learners
from tetralens.forum.schema import LAYOUTS
from tetralens.functions.quoting import sql_schema
from tetralens.operators.frames import create_literal_df
from tetralens.reviews.schema import WORD_LIST_COLUMNS
from tetralens.sources.stage import STAGE_SCHEMA

SMALL_LEARNERS = {
    name: partial(learner, trees=8) for name, learner in standard_learners(8).items()
}

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats to about nine digits."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:5]}"
    for row, other in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's result on the Parquet tables in ``data_dir``."""
    expected = open_duckdb(data_dir).sql(sql)
    types = [_DUCKDB_TYPES[str(name)] for name in expected.types]
    assert actual.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows(actual, expected.fetchall())


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def make_forum_table(
    spark: SparkSession, feed: str, column_names: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a forum table with the named columns populated from ``rows`` and the rest null."""
    columns = LAYOUTS[feed].columns
    records = [dict(zip(column_names.split(), row, strict=True)) for row in rows]
    padded_rows = [[row.get(name) for name in columns] for row in records]
    return create_literal_df(spark, padded_rows, sql_schema(columns))


def make_word_table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, sql_schema(WORD_LIST_COLUMNS))


def staged(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    rows = [(path, datetime(2025, 1, 1), content) for path, content in files.items()]
    return create_literal_df(spark, rows, STAGE_SCHEMA)


def write_files(base_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the scratch tables written by ``materialize`` that still exist."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
    return value == other


def _sort_key(row: tuple) -> list[str]:
    def canonical_repr(value: object) -> str:
        if isinstance(value, float) and math.isfinite(value):
            value = round(float(value), 6)
            return repr(int(value) if value.is_integer() else value)
        return repr(value)

    return [canonical_repr(value) for value in row]
