"""Trial runs of the jobs on a folder of Parquet tables.

Each writes to its own scratch database or folder, which lasts for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from tetralens.causal.schema import SPEND_COLUMNS
from tetralens.classify.samples import Samples
from tetralens.forum.feeds import ParsedFeed, parse_comments
from tetralens.forum.schema import COMMENTS_FEED, LAYOUTS, LOADED_TABLES
from tetralens.forum.thread_table import question_threads
from tetralens.plans import warehouse
from tetralens.plans.classifier_study import score_unlabelled
from tetralens.plans.daily_activity import build_daily_activity, refresh_daily_activity
from tetralens.plans.hotel_study import run_synthetic_control
from tetralens.sources.catalog import replace_table, scratch_database
from tetralens.sources.json_arrays import as_json_text
from tetralens.sources.scratch import create_scratch_folder
from tetralens.sources.stage import read_stage
from tetralens.sources.tables import read_table, table_path


def forum_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files, migrate users, publish metrics and return the summary totals."""
    return warehouse.run_warehouse(
        spark, _stage_path(data_dir), scratch_database(spark)
    )


def forum_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eight feeds and return a load report for the written tables."""
    database = scratch_database(spark)
    warehouse.load_feeds(spark, _stage_path(data_dir), database)
    report = warehouse.load_report(spark, _stage_path(data_dir), database)
    return report.drop("gzip_files", "unreadable_files")


def stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged files without loading them; return each reject's location and reason."""
    rejects = warehouse.validate_stage(
        spark, _stage_path(data_dir), scratch_database(spark)
    )
    return rejects.drop("raw", "feed")


def load_posts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comma-separated posts, which have quoted multiline bodies."""
    return _load_feed_table(spark, data_dir, "posts")


def load_votes_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-separated votes."""
    return _load_feed_table(spark, data_dir, "votes")


def load_tags_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tab-separated tags."""
    return _load_feed_table(spark, data_dir, "tags")


def load_badges_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the badges, mapping each class code to its label."""
    return _load_feed_table(spark, data_dir, "badges")


def load_comments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the comments as raw JSON, one row per array element."""
    return as_json_text(_load_feed_table(spark, data_dir, COMMENTS_FEED))


def structured_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON comments and read them through the view with six typed columns."""
    return _load_feed_table(spark, data_dir, COMMENTS_FEED, warehouse.COMMENTS_VIEW)


def forum_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily activity table from the loaded tables, then merge in the staged records."""
    table = f"{scratch_database(spark)}.daily_activity"
    build_daily_activity(_read_loaded_feeds(spark, data_dir), table)
    return refresh_daily_activity(spark, _stage_path(data_dir), table)


def question_thread_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one record per question, with its answers, comments, votes, edits and links."""
    feed_dfs = _read_loaded_feeds(spark, data_dir)
    files = read_stage(spark, _stage_path(data_dir))
    comments = parse_comments(ParsedFeed.of_files(files, COMMENTS_FEED).rows())
    threads = question_threads(
        feed_dfs["posts"],
        comments,
        feed_dfs["votes"],
        feed_dfs["post_history"],
        feed_dfs["post_links"],
    )
    return replace_table(threads, f"{scratch_database(spark)}.question_threads")


def did_synthetic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend for the concert market and its synthetic control."""
    spend = read_table(spark, data_dir, "hotel_spend", SPEND_COLUMNS)
    return run_synthetic_control(spend, create_scratch_folder(spark))


def wine_score_untasted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a gradient-boosted tree model, and predict the quality of unlabelled wines."""
    return score_unlabelled(
        Samples.of(read_table(spark, data_dir, "wine")), create_scratch_folder(spark)
    )


def _stage_path(data_dir: str) -> str:
    return table_path(data_dir, "stage_files")


def _read_loaded_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed: read_table(spark, data_dir, name, LAYOUTS[feed].columns)
        for name, feed in LOADED_TABLES.items()
    }


def _load_feed_table(
    spark: SparkSession, data_dir: str, feed: str, view: str | None = None
) -> DataFrame:
    database = scratch_database(spark)
    warehouse.load_feeds(spark, _stage_path(data_dir), database, [feed])
    return spark.table(f"{database}.{view or warehouse.table_name(feed)}")
