"""A daily forum activity table that handles late-arriving and duplicate records.

The table is aggregated from ``<table>_events``, an append-only ledger. Each entry assigns an event
to its earliest known date and records the date it supersedes, if any. A refresh appends only
missing entries, so it is idempotent and safe to rerun after a failure.
"""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tetralens.forum.feeds import ParsedFeed, rejects_by_feed
from tetralens.forum.schema import ANSWER, EDIT_TYPES, QUESTION
from tetralens.operators.frames import union_all
from tetralens.sources import catalog
from tetralens.sources.stage import read_stage

# SQL expressions for each feed, as (activity type, event id, event time).
ACTIVITIES = {
    "posts": (
        f"CASE post_type_id WHEN {QUESTION} THEN 'question' WHEN {ANSWER} THEN 'answer' END",
        "post_id",
        "creation_date",
    ),
    "post_history": (
        f"IF(post_history_type_id IN {EDIT_TYPES}, 'edit', NULL)",
        "post_history_id",
        "creation_date",
    ),
    "votes": ("'vote'", "vote_id", "creation_date"),
    "badges": ("'badge'", "badge_id", "date"),
    "users": ("'signup'", "user_id", "creation_date"),
}


def build_daily_activity(feed_dfs: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Fully rebuild the table from the loaded data of each feed in ``ACTIVITIES``."""
    entries = _events(feed_dfs).selectExpr(
        "*", "date(NULL) AS left_date", "false AS staged"
    )
    catalog.replace_table(entries, f"{table}_events")
    return _publish(entries.sparkSession, table)


def refresh_daily_activity(spark: SparkSession, stage: str, table: str) -> DataFrame:
    """Merge staged records into the daily activity table, however late they arrive.

    Per activity and date, ``events_before`` is the event count at the last full build,
    ``events_after`` is the current count, and ``running_total`` is its cumulative sum. Malformed
    records are written to ``<table>_rejects``.
    """
    files = read_stage(spark, stage)
    ledger_table = f"{table}_events"
    with ExitStack() as stack:
        parsed_feeds = [
            stack.enter_context(ParsedFeed.of_files(files, feed)) for feed in ACTIVITIES
        ]
        staged_df = _events({parsed.feed: parsed.rows() for parsed in parsed_feeds})
        existing_df = spark.table(ledger_table).selectExpr(
            "activity", "id", "activity_date AS known_date"
        )
        new_entries = (
            staged_df.join(existing_df, ["activity", "id"], "left")
            .groupBy(*staged_df.columns)
            .agg(F.min("known_date").alias("left_date"))
            .where("left_date IS NULL OR activity_date < left_date")
        )
        catalog.append_rows(new_entries.withColumn("staged", F.lit(True)), ledger_table)
        catalog.append_missing(rejects_by_feed(parsed_feeds), f"{table}_rejects")
    return _publish(spark, table)


def _events(feed_dfs: Mapping[str, DataFrame]) -> DataFrame:
    events = union_all(
        feed_dfs[feed].selectExpr(
            f"{activity} AS activity", f"{id_col} AS id", f"date({time_col}) AS day"
        )
        for feed, (activity, id_col, time_col) in ACTIVITIES.items()
    )
    return (
        events.dropna()
        .groupBy("activity", "id")
        .agg(F.min("day").alias("activity_date"))
    )


def _publish(spark: SparkSession, table: str) -> DataFrame:
    deltas_sql = "stack(2, activity_date, 1, left_date, -1) AS (activity_date, events)"
    running_window = Window.partitionBy("activity").orderBy("activity_date")
    daily_df = (
        spark.table(f"{table}_events")
        .selectExpr("activity", "staged", deltas_sql)
        .where("activity_date IS NOT NULL")
        .groupBy("activity", "activity_date")
        .agg(
            F.expr("count_if(NOT staged) AS events_before"),
            F.sum("events").alias("events_after"),
        )
        .withColumn("running_total", F.sum("events_after").over(running_window))
        .where("events_before > 0 OR events_after > 0")
    )
    catalog.recover_table(spark, table)
    catalog.create_table(daily_df, table)
    catalog.rewrite_table(daily_df, table)
    return spark.table(table)
