"""Entry points that run the forum reports on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tetralens.forum import activity, audits, feeds, links, metrics, threads
from tetralens.forum.schema import COMMENTS_FEED, FEED_FOLDERS, LAYOUTS, LOADED_TABLES
from tetralens.reviews.schema import WORD_LIST_COLUMNS
from tetralens.sources.stage import feed_from_path, read_stage
from tetralens.sources.tables import read_table, table_path


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged files with their feed and size."""
    files = read_stage(spark, table_path(data_dir, "stage_files"))
    return files.select(
        "path", feed_from_path(FEED_FOLDERS).alias("feed"), "size_bytes"
    )


def comments_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON keys and types in staged comments, marking keys missing from the typed view."""
    return feeds.comment_key_profile(_read_staged_feed(spark, data_dir, COMMENTS_FEED))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user profiles."""
    return metrics.user_count(_read_forum_table(spark, data_dir, "forum_users"))


def top_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five distinct (display name, reputation) pairs by reputation."""
    return metrics.top_reputation(_read_forum_table(spark, data_dir, "forum_users"))


def users_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per calendar year."""
    return metrics.users_per_year(_read_forum_table(spark, data_dir, "forum_users"))


def recent_access_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of users whose last access is on or after 2023-01-01."""
    return metrics.recent_access_pct(_read_forum_table(spark, data_dir, "forum_users"))


def veteran_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with a tenure of at least seven years."""
    users = _read_forum_table(spark, data_dir, "forum_users")
    return metrics.veteran_users(
        users.withColumn(metrics.TENURE_COLUMN, metrics.tenure())
    )


def gold_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold badge awards."""
    return metrics.filter_badges_by_class(_read_decoded_badges(spark, data_dir))


def gold_badge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards per gold badge."""
    return metrics.gold_badge_counts(_read_decoded_badges(spark, data_dir))


def top_badge_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by badge count."""
    return metrics.top_badge_earners(_read_forum_table(spark, data_dir, "badges"))


def post_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest post creation timestamps."""
    return metrics.post_date_range(_read_forum_table(spark, data_dir, "posts"))


def posts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new posts per calendar year."""
    return metrics.posts_per_year(_read_forum_table(spark, data_dir, "posts"))


def accepted_answer_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of questions with an accepted answer."""
    return metrics.accepted_answer_pct(_read_forum_table(spark, data_dir, "posts"))


def no_answer_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of unanswered questions."""
    return metrics.no_answer_pct(_read_forum_table(spark, data_dir, "posts"))


def most_edited_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 titled posts by number of history entries."""
    return metrics.most_edited_posts(
        _read_forum_table(spark, data_dir, "posts"),
        _read_forum_table(spark, data_dir, "post_history"),
    )


def top_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten display names by number of post history comments."""
    return metrics.top_commenters(
        _read_forum_table(spark, data_dir, "post_history"),
        _read_forum_table(spark, data_dir, "forum_users"),
    )


def flagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts with a spam or offensive vote."""
    return metrics.flagged_posts(_read_forum_table(spark, data_dir, "votes"))


def forum_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each loaded table for null IDs, duplicate rows and conflicting rows."""
    return audits.key_audit(_read_loaded_tables(spark, data_dir))


def forum_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned user and post references per foreign key column."""
    return audits.foreign_key_audit(_read_loaded_tables(spark, data_dir))


def post_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose stored counters do not match their votes and answers."""
    return audits.post_counter_audit(
        _read_forum_table(spark, data_dir, "posts"),
        _read_forum_table(spark, data_dir, "votes"),
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts, edits and badges in one row per user."""
    table_names = ("forum_users", "posts", "post_history", "badges")
    return activity.user_activity_profile(
        *[_read_forum_table(spark, data_dir, name) for name in table_names]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by signup-year cohort."""
    return activity.cohort_retention(_read_forum_table(spark, data_dir, "forum_users"))


def edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's edits, starting a new session after a gap of over 30 minutes."""
    return activity.edit_sessions(_read_forum_table(spark, data_dir, "post_history"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users per month, per year and overall."""
    return activity.approx_active_users(
        _read_forum_table(spark, data_dir, "post_history")
    )


def tag_question_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accepted-answer and no-answer rates per tag, joined to the staged tags feed."""
    return threads.tag_question_health(
        _read_forum_table(spark, data_dir, "posts"),
        _read_staged_feed(spark, data_dir, "tags"),
    )


def answer_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to first answer by question year."""
    return threads.answer_delay_by_year(_read_forum_table(spark, data_dir, "posts"))


def post_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each post's latest title, body and tags from its history."""
    return threads.post_latest_revision(
        _read_forum_table(spark, data_dir, "post_history")
    )


def comment_sentiment_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of staged comments per post and mark flagged posts."""
    return threads.comment_sentiment_by_post(
        feeds.parse_comments(_read_staged_feed(spark, data_dir, COMMENTS_FEED)),
        _read_forum_table(spark, data_dir, "votes"),
        read_table(spark, data_dir, "word_list", WORD_LIST_COLUMNS),
    )


def duplicate_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each duplicate question to the root of its chain of duplicate links."""
    return links.duplicate_chain_roots(_read_forum_table(spark, data_dir, "post_links"))


def linked_post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the post link graph."""
    return links.linked_post_groups(_read_forum_table(spark, data_dir, "post_links"))


def _read_forum_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(
        spark, data_dir, table_name, LAYOUTS[LOADED_TABLES[table_name]].columns
    )


def _read_decoded_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.decode_badge_class(_read_forum_table(spark, data_dir, "badges"))


def _read_loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _read_forum_table(spark, data_dir, name) for name in LOADED_TABLES}


def _read_staged_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    files = read_stage(spark, table_path(data_dir, "stage_files"))
    return feeds.ParsedFeed.of_files(files, feed).rows()
