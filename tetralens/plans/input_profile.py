"""Data profiling for CSV inputs without a schema."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tetralens.operators.frames import create_literal_df
from tetralens.session import run_concurrently
from tetralens.sources.csv_files import profile_columns, read_text_columns

logger = logging.getLogger(__name__)

_PROFILE_SCHEMA = """source_name string, column_name string, column_no int, row_count bigint,
    missing_count bigint, inferred_kind string, type_name string"""


def profile_inputs(
    spark: SparkSession, paths: Mapping[str, str], preview_rows: int = 5
) -> DataFrame:
    """Return the row count, missing count and inferred kind for every column of each source.

    Also logs the first ``preview_rows`` rows of each source.
    """

    def profile_source(source: str) -> list[tuple]:
        raw_df = read_text_columns(spark, paths[source])
        preview = "\n".join(str(row.asDict()) for row in raw_df.take(preview_rows))
        logger.info("First rows of %s:\n%s", source, preview)
        return [(source, *column) for column in profile_columns(raw_df)]

    profiles = run_concurrently(
        spark, [partial(profile_source, source) for source in paths]
    )
    column_profiles = [column for profile in profiles for column in profile]
    return create_literal_df(spark, column_profiles, _PROFILE_SCHEMA).drop("type_name")
