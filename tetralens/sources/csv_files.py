"""Read and write CSV files for analysis, with a header row and no declared schema."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tetralens.functions.parsing import full_match_sql
from tetralens.functions.quoting import sql_name, sql_string, sql_strings
from tetralens.operators.ordering import with_row_numbers
from tetralens.sources.filesystem import require_input
from tetralens.sources.scratch import materialize

# Values treated as missing, in addition to empty fields.
MISSING_MARKERS = ("NA", "N/A", "NaN", "null")

_INTEGER = r"-?\d++"
_NUMBER = r"[-+]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?|(?i:inf|infinity))"
_UNCLOSED_QUOTE_PATTERN = r'(?:(?:"(?:[^"]+|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]+|"")*+'

# (kind, Spark type) pairs, narrowest first. A column gets the widest type among its values.
_INFERRED_TYPES = (
    ("integer", "bigint"),
    ("integer", "decimal(38, 0)"),
    ("integer", "string"),
    ("float", "double"),
    ("text", "string"),
)
_CORRUPT_RECORD_COLUMN = "_ragged_row"


class ColumnProfile(NamedTuple):
    """Row count, missing-value count and inferred type of a column."""

    column_name: str
    column_no: int
    row_count: int
    missing_count: int
    inferred_kind: str | None = None
    type_name: str = "string"


class ParseResult(NamedTuple):
    """Successfully parsed ``rows``, and ``rejects`` with ``reason`` and ``raw`` columns."""

    rows: DataFrame
    rejects: DataFrame


def read_text_columns(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read CSV with every column as an untrimmed string and empty fields as null.

    The read fails if a row's field count differs from the header's. Files are splittable unless
    quoted fields span lines, in which case each file is read by a single task. If ``multi_line``
    is None, an extra scan detects which case applies.
    """
    return _build_csv_reader(spark, path, multi_line).csv(path, mode="FAILFAST")


def read_typed(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    other_columns: str | None = None,
    key: str | None = None,
    multi_line: bool | None = None,
) -> ParseResult:
    """Parse CSV once into the given column types, returning valid and rejected rows separately.

    A row is rejected if it has the wrong field count or a non-missing value that fails to cast.
    If ``other_columns`` is set, columns not in ``types`` are kept and cast to that type. If the
    input has no ``key`` column, it is generated from the 1-based row number.
    """
    reader = _build_csv_reader(spark, path, multi_line)
    schema = reader.csv(path).schema.add(_CORRUPT_RECORD_COLUMN, "string")
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    if key is not None and key not in raw_df.columns:
        raw_df = _with_row_number_key(raw_df, key)
    column_names = [name for name in raw_df.columns if name != _CORRUPT_RECORD_COLUMN]
    if missing_columns := [name for name in types if name not in column_names]:
        raise ValueError(
            f"The input lacks the columns {missing_columns}; it has {column_names}"
        )
    if other_columns is not None:
        types = dict.fromkeys(column_names, other_columns) | dict(types)
    cast_exprs = {
        name: _build_cast_expr(sql_name(name), type_name)
        for name, type_name in types.items()
    }
    null_markers = sql_strings(["", *MISSING_MARKERS])
    bad_value_cases = " ".join(
        f"WHEN {expr} IS NULL AND string({sql_name(name)}) NOT IN ({null_markers}) "
        f"THEN {sql_string(f'bad_value: {name}')}"
        for name, expr in cast_exprs.items()
    )
    row_json = f"to_json(struct({', '.join(map(sql_name, column_names))}))"
    validated_df = materialize(
        raw_df.selectExpr(
            *[f"{expr} AS {sql_name(name)}" for name, expr in cast_exprs.items()],
            f"CASE WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'bad_shape' {bad_value_cases} END AS _reason",
            f"IF(_reason IS NULL, NULL, coalesce({_CORRUPT_RECORD_COLUMN}, {row_json})) AS _raw",
        )
    )
    return ParseResult(
        validated_df.where("_reason IS NULL").drop("_reason", "_raw"),
        validated_df.where("_reason IS NOT NULL").selectExpr(
            "_reason AS reason", "_raw AS raw"
        ),
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header to a new folder, quoting as needed and keeping whitespace."""
    df.write.csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def profile_columns(
    raw_df: DataFrame, missing: Collection[str] = MISSING_MARKERS
) -> list[ColumnProfile]:
    """Count rows and missing values and infer the type of each string column, in one pass."""
    agg_exprs = []
    for name in map(sql_name, raw_df.columns):
        is_missing = f"({name} IS NULL OR {name} IN ({sql_strings(['', *missing])}))"
        type_rank_expr = f"""CASE
            WHEN {is_missing} THEN NULL
            WHEN {full_match_sql(name, _INTEGER)} THEN CASE
                WHEN try_cast({name} AS bigint) IS NOT NULL THEN 0
                WHEN try_cast({name} AS decimal(38, 0)) IS NOT NULL THEN 1 ELSE 2 END
            WHEN {full_match_sql(name, _NUMBER)} THEN 3 ELSE 4 END"""
        agg_exprs.append(f"struct(count_if({is_missing}), max({type_rank_expr}))")
    row_count, *stats = raw_df.selectExpr("count(*)", *agg_exprs).first()
    return [
        ColumnProfile(
            name,
            column_no,
            row_count,
            missing_count,
            *(() if type_rank is None else _INFERRED_TYPES[type_rank]),
        )
        for column_no, (name, (missing_count, type_rank)) in enumerate(
            zip(raw_df.columns, stats, strict=True), 1
        )
    ]


def read_inferred(
    spark: SparkSession,
    path: str,
    multi_line: bool | None = None,
    missing: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Read CSV with the schema inferred from all rows and missing values as null.

    Integer columns never lose precision: they become decimals beyond 64 bits and strings beyond
    38 digits.
    """
    raw_df = read_text_columns(spark, path, multi_line)
    cast_exprs = []
    for profile in profile_columns(raw_df, missing):
        name = sql_name(profile.column_name)
        value_or_null = f"IF({name} IN ({sql_strings(['', *missing])}), NULL, {name})"
        cast_exprs.append(f"CAST({value_or_null} AS {profile.type_name}) AS {name}")
    return raw_df.selectExpr(*cast_exprs)


def _build_csv_reader(
    spark: SparkSession, path: str, multi_line: bool | None
) -> DataFrameReader:
    require_input(spark, path)
    if multi_line is None:
        quoted_lines = spark.read.text(path).where(F.col("value").contains('"'))
        multi_line = not quoted_lines.where(
            full_match_sql("value", _UNCLOSED_QUOTE_PATTERN)
        ).isEmpty()
    # Disable column pruning so the parser can validate each row's field count.
    return spark.read.options(
        header=True,
        escape='"',
        multiLine=multi_line,
        enforceSchema=False,
        columnPruning=False,
    )


def _build_cast_expr(expr: str, type_name: str) -> str:
    if type_name in ("int", "bigint"):
        # Exports often write integers as floats (e.g. 23.0) when the column has missing values.
        expr = rf"regexp_replace({expr}, r'\.0*$', '')"
    return f"try_cast({expr} AS {type_name})"


def _with_row_number_key(df: DataFrame, key: str) -> DataFrame:
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return with_row_numbers(df.withColumn("_place", sort_key), ["_place"], key).drop(
        "_place"
    )
