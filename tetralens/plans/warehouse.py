"""Forum warehouse pipeline: load staged files and publish metrics.

The pipeline is idempotent. Every step overwrites its output, so a rerun, or a retry after an
interruption at any point, produces the same tables.
"""

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.forum import metrics
from tetralens.forum.feeds import ParsedFeed, rejects_by_feed
from tetralens.forum.schema import COMMENTS_FEED, COMMENT_COLUMNS, FEEDS, FEED_FOLDERS
from tetralens.functions.quoting import sql_name
from tetralens.operators.frames import union_all
from tetralens.plans.users import migrate_tenure
from tetralens.session import run_concurrently, settings
from tetralens.sources import json_arrays
from tetralens.sources.catalog import create_database, replace_partitions, replace_table
from tetralens.sources.scratch import materialize
from tetralens.sources.stage import (
    find_compressed_files,
    feed_from_path,
    is_in_feed,
    read_stage,
)

COMMENTS_TABLE = "comments_json"
COMMENTS_VIEW = "structured_comments"
QUARANTINE_TABLE = "stage_rejects"

_SINGLE_ROW_METRICS = (
    "post_date_range",
    "user_count",
    "recent_access_pct",
    "accepted_answer_pct",
    "no_answer_pct",
    "flagged_posts",
)


def run_warehouse(spark: SparkSession, stage: str, database: str) -> DataFrame:
    """Load all feeds, backfill user tenure, publish the metrics, and return a one-row summary."""
    load_feeds(spark, stage, database)
    migrate_tenure(spark, f"{database}.users")
    metric_tables = publish_metrics(spark, database)
    gold_badges_df = metrics.filter_badges_by_class(spark.table(f"{database}.badges"))
    veteran_users_df = metrics.veteran_users(spark.table(f"{database}.users"))
    summary_dfs = [
        *[metric_tables[name] for name in _SINGLE_ROW_METRICS],
        gold_badges_df.selectExpr("count(*) AS gold_badges"),
        veteran_users_df.selectExpr("count(*) AS veteran_users"),
    ]
    combined_df = union_all(summary_dfs, allow_missing=True)
    return combined_df.selectExpr(
        *[f"max({name}) AS {name}" for name in combined_df.columns]
    )


def load_feeds(
    spark: SparkSession,
    stage: str,
    database: str,
    feeds: Collection[str] = FEEDS,
    prefixes: Mapping[str, str] = FEED_FOLDERS,
) -> None:
    """Overwrite the given feeds' tables and quarantine partitions from a stage.

    Files are matched to a feed by path prefix, and may be uncompressed or gzipped.
    """
    files_df = read_stage(spark, stage)
    with ExitStack() as stack:
        parse_tasks = [
            partial(ParsedFeed.of_files, files_df, feed, prefixes) for feed in feeds
        ]
        parsed_feeds = [
            stack.enter_context(feed) for feed in run_concurrently(spark, parse_tasks)
        ]
        _write_parsed_feeds(spark, parsed_feeds, database)


def load_by_prefix(
    spark: SparkSession, stage: str, database: str, feed: str, prefix: str
) -> DataFrame:
    """Overwrite one feed's table and rejects from the staged files matching a name prefix.

    Returns one row per matching file: ``path``, ``table_name``, ``loaded_rows`` and ``rejected``.
    """
    files_df = read_stage(spark, stage).where(is_in_feed(feed, {feed: prefix}))
    with ParsedFeed.of_files(files_df, feed, {feed: prefix}) as parsed_feed:
        _write_parsed_feeds(spark, [parsed_feed], database)
        counts_df = parsed_feed.records.groupBy("path").agg(
            F.expr("count_if(reason IS NULL) AS loaded_rows"),
            F.count("reason").alias("rejected"),
        )
        file_tables_df = files_df.select(
            "path", F.lit(table_name(feed)).alias("table_name")
        )
        return materialize(file_tables_df.join(counts_df, "path", "left").fillna(0))


def load_line_files(spark: SparkSession, path: str, database: str, feed: str) -> None:
    """Overwrite one feed's table and rejects from line-delimited files, read in parallel splits.

    A staged file is normally read by a single task, because quoted line breaks can only be detected
    by parsing from the start. This loader is faster for a few very large files. The comments feed
    must be in JSON Lines format.
    """
    with ParsedFeed.of_lines(spark, path, feed) as parsed_feed:
        _write_parsed_feeds(spark, [parsed_feed], database)


def validate_stage(
    spark: SparkSession,
    stage: str,
    database: str,
    feeds: Collection[str] = FEEDS,
    prefixes: Mapping[str, str] = FEED_FOLDERS,
) -> DataFrame:
    """Write malformed records and files, with their raw text, to the quarantine table."""
    files_df = read_stage(spark, stage)
    create_database(spark, database)
    _quarantine_rejects(
        [ParsedFeed.of_files(files_df, feed, prefixes) for feed in feeds], database
    )
    return spark.table(f"{database}.{QUARANTINE_TABLE}")


def publish_metrics(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Write each of the thirteen metrics to its own table, and return the tables by metric name."""
    users_df, posts_df, history_df, badges_df, votes_df = (
        spark.table(f"{database}.{name}")
        for name in ("users", "posts", "post_history", "badges", "votes")
    )
    metric_dfs = {
        "post_date_range": metrics.post_date_range(posts_df),
        "user_count": metrics.user_count(users_df),
        "top_reputation": metrics.top_reputation(users_df),
        "users_per_year": metrics.users_per_year(users_df),
        "recent_access_pct": metrics.recent_access_pct(users_df),
        "gold_badge_counts": metrics.gold_badge_counts(badges_df),
        "top_badge_earners": metrics.top_badge_earners(badges_df),
        "posts_per_year": metrics.posts_per_year(posts_df),
        "accepted_answer_pct": metrics.accepted_answer_pct(posts_df),
        "no_answer_pct": metrics.no_answer_pct(posts_df),
        "most_edited_posts": metrics.most_edited_posts(posts_df, history_df),
        "top_commenters": metrics.top_commenters(history_df, users_df),
        "flagged_posts": metrics.flagged_posts(votes_df),
    }
    write_tasks = [
        partial(replace_table, df, f"{database}.{name}")
        for name, df in metric_dfs.items()
    ]
    return dict(zip(metric_dfs, run_concurrently(spark, write_tasks), strict=True))


def load_report(
    spark: SparkSession,
    stage: str,
    database: str,
    prefixes: Mapping[str, str] = FEED_FOLDERS,
) -> DataFrame:
    """Return per-table counts of files, rows, rejects, distinct ids and nulls after a full load.

    ``gzip_files`` counts compressed files, and ``unreadable_files`` counts the corrupt ones.
    """
    files_df = read_stage(spark, stage)
    feed = feed_from_path(prefixes).alias("feed")
    is_unreadable = F.col("reason") == "bad_archive"
    count_dfs = [
        files_df.groupBy(feed).agg(F.count("*").alias("file_count")),
        find_compressed_files(files_df)
        .groupBy(feed)
        .agg(F.count("*").alias("gzip_files")),
        spark.table(f"{database}.{QUARANTINE_TABLE}")
        .groupBy("feed")
        .agg(
            F.count_if(is_unreadable).alias("unreadable_files"),
            F.count_if(~is_unreadable).alias("rejected"),
        ),
    ]
    report_df = union_all(_summarize_table(spark, database, feed) for feed in FEEDS)
    for count_df in count_dfs:
        report_df = report_df.join(count_df, "feed", "left")
    file_count_cols = ("file_count", "gzip_files", "unreadable_files")
    return report_df.fillna(0).select(
        "table_name",
        *file_count_cols,
        "loaded_rows",
        "rejected",
        "distinct_ids",
        "null_cells",
    )


def table_name(feed: str) -> str:
    """Return the name of a feed's target table."""
    return COMMENTS_TABLE if feed == COMMENTS_FEED else feed


def _write_parsed_feeds(
    spark: SparkSession, parsed_feeds: Sequence[ParsedFeed], database: str
) -> None:
    def write_feed(feed: ParsedFeed) -> None:
        replace_table(feed.rows(), f"{database}.{table_name(feed.feed)}")
        if feed.feed == COMMENTS_FEED:
            select_list = ", ".join(json_arrays.typed_field_exprs(COMMENT_COLUMNS))
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{COMMENTS_VIEW} AS "
                f"SELECT {select_list} FROM {database}.{COMMENTS_TABLE}"
            )

    create_database(spark, database)
    with settings(spark, json_arrays.NO_VARIANT_SHREDDING_CONF):
        run_concurrently(spark, [partial(write_feed, feed) for feed in parsed_feeds])
    _quarantine_rejects(parsed_feeds, database)


def _quarantine_rejects(parsed_feeds: Sequence[ParsedFeed], database: str) -> None:
    feeds = [parsed_feed.feed for parsed_feed in parsed_feeds]
    replace_partitions(
        rejects_by_feed(parsed_feeds), f"{database}.{QUARANTINE_TABLE}", "feed", feeds
    )


def _summarize_table(spark: SparkSession, database: str, feed: str) -> DataFrame:
    df = spark.table(f"{database}.{COMMENTS_VIEW if feed == COMMENTS_FEED else feed}")
    columns = [sql_name(name) for name in df.columns]
    return df.selectExpr(
        f"'{feed}' AS feed",
        f"'{table_name(feed)}' AS table_name",
        "count(*) AS loaded_rows",
        f"count(DISTINCT {columns[0]}) AS distinct_ids",
        f"sum({' + '.join(f'int({name} IS NULL)' for name in columns)}) AS null_cells",
    )
