"""Parse staged forum files into valid table rows and rejected records."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.forum.schema import (
    BADGE_CLASSES,
    COMMENTS_FEED,
    COMMENT_COLUMNS,
    FEED_FOLDERS,
    LAYOUTS,
    UNKNOWN_BADGE_CLASS,
)
from tetralens.functions.numeric import decode
from tetralens.functions.quoting import sql_name
from tetralens.operators.frames import union_all
from tetralens.sources import delimited, json_arrays
from tetralens.sources.stage import is_in_feed

_VALIDATION_COLUMNS = ("path", "record_no", "reason", "field_no")


@dataclass(frozen=True)
class ParsedFeed:
    """The parsed records of a feed, each of which is either valid or rejected.

    As a context manager it caches the records, so writing both outputs parses the input only once.
    """

    feed: str
    records: DataFrame

    @classmethod
    def of_files(
        cls, files_df: DataFrame, feed: str, prefixes: Mapping[str, str] = FEED_FOLDERS
    ) -> "ParsedFeed":
        """Parse the staged files that belong to the feed."""
        feed_files_df = files_df.where(is_in_feed(feed, prefixes))
        if feed == COMMENTS_FEED:
            return cls(feed, json_arrays.read_elements(feed_files_df))
        return cls(
            feed,
            _cast_records(delimited.read_records(feed_files_df, LAYOUTS[feed]), feed),
        )

    @classmethod
    def of_lines(cls, spark: SparkSession, path: str, feed: str) -> "ParsedFeed":
        """Parse line-delimited files, which Spark can split across tasks."""
        if feed == COMMENTS_FEED:
            return cls(feed, json_arrays.read_json_lines(spark, path))
        return cls(
            feed,
            _cast_records(
                delimited.read_line_records(spark, path, LAYOUTS[feed]), feed
            ),
        )

    def __enter__(self) -> "ParsedFeed":
        self.records.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.records.unpersist()

    def rows(self, *extra_exprs: str) -> DataFrame:
        """Return valid rows, including duplicates, in the table schema plus ``extra_exprs``."""
        if self.feed == COMMENTS_FEED:
            return json_arrays.to_raw_elements(self.records).selectExpr(
                "*", *extra_exprs
            )
        columns = map(sql_name, LAYOUTS[self.feed].columns)
        valid_df = self.records.where("reason IS NULL").selectExpr(
            *columns, *extra_exprs
        )
        return decode_badge_class(valid_df) if self.feed == "badges" else valid_df

    def rejects(self) -> DataFrame:
        """Return the rejected records as ``path, record_no, reason, field_no, raw``."""
        return self.records.where("reason IS NOT NULL").select(
            *_VALIDATION_COLUMNS, "raw"
        )


def rejects_by_feed(parsed_feeds: Iterable[ParsedFeed]) -> DataFrame:
    """Union the rejected records of several feeds, appending a ``feed`` column."""
    return union_all(
        parsed.rejects().withColumn("feed", F.lit(parsed.feed))
        for parsed in parsed_feeds
    )


def decode_badge_class(badges_df: DataFrame) -> DataFrame:
    """Replace ``class_code`` with a ``class`` column containing its label."""
    label = decode("class_code", BADGE_CLASSES, UNKNOWN_BADGE_CLASS)
    return badges_df.withColumn("class_code", label).withColumnRenamed(
        "class_code", "class"
    )


def parse_comments(elements_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Extract the six comment columns from raw JSON elements; uncastable values become null."""
    return elements_df.selectExpr(
        *json_arrays.typed_field_exprs(COMMENT_COLUMNS), *extra_exprs
    )


def comment_key_profile(elements_df: DataFrame) -> DataFrame:
    """Profile JSON keys and types to detect schema drift, flagging keys in the comments view."""
    in_view = F.col("json_key").isin(*COMMENT_COLUMNS)
    return json_arrays.profile_keys(elements_df).withColumn("in_view", in_view)


def _cast_records(records_df: DataFrame, feed: str) -> DataFrame:
    raw_if_rejected = "IF(reason IS NULL, NULL, raw) AS raw"
    return records_df.selectExpr(
        *delimited.typed_column_exprs(LAYOUTS[feed]),
        *_VALIDATION_COLUMNS,
        raw_if_rejected
    )
