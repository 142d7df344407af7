"""Streaming jobs that maintain the forum's comments, flag counts and edit counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.forum.feeds import ParsedFeed, parse_comments
from tetralens.forum.metrics import filter_flag_votes
from tetralens.forum.schema import (
    COMMENTS_FEED,
    COMMENT_COLUMNS,
    OFFENSIVE_VOTE,
    SPAM_VOTE,
)
from tetralens.functions.hashing import row_fingerprint
from tetralens.sources import json_arrays
from tetralens.streaming.job import StreamJob


def ingest_comments(job: StreamJob, files: DataFrame) -> None:
    """Parse incoming comment files and append the deduplicated rows to the ``comments`` table.

    Malformed files and comments without an id go to ``comment_rejects``. The deduplication state
    stores each comment's id and fingerprint, not its text.
    """
    parsed = job.relay("parsed_comments", _parse_comment_files(files))
    fingerprint = row_fingerprint(COMMENT_COLUMNS)
    deduplicated = (
        parsed.where("reason IS NULL")
        .withColumns(fingerprint)
        .dropDuplicates(["comment_id", *fingerprint])
    )
    job.append("comments", deduplicated.select(*COMMENT_COLUMNS))
    job.append(
        "comment_rejects", parsed.where("reason IS NOT NULL").drop(*COMMENT_COLUMNS)
    )


def track_daily_flags(job: StreamJob, votes: DataFrame) -> None:
    """Maintain ``daily_flags``: distinct counts of spam votes, offensive votes and posts per day.

    Structured Streaming does not support distinct aggregations, so each vote is unpivoted into
    two rows, one for its id and one for its post id, which are then deduplicated and counted.
    This avoids collecting all of a day's ids in one place.
    """
    unpivoted = (
        filter_flag_votes(votes)
        .where("creation_date IS NOT NULL")
        .selectExpr(
            "creation_date AS vote_date",
            "stack(2, vote_type_id, vote_id, NULL, post_id) AS (vote_type_id, id)",
        )
    )
    daily_counts = (
        unpivoted.distinct()
        .groupBy("vote_date")
        .agg(
            F.expr(f"count(IF(vote_type_id = {SPAM_VOTE}, id, NULL)) AS spam_votes"),
            F.expr(
                f"count(IF(vote_type_id = {OFFENSIVE_VOTE}, id, NULL)) AS offensive_votes"
            ),
            F.expr("count(IF(vote_type_id IS NULL, id, NULL)) AS distinct_posts"),
        )
    )
    job.upsert("daily_flags", daily_counts, ["vote_date"])


def track_post_updates(job: StreamJob, history: DataFrame, posts: DataFrame) -> None:
    """Maintain ``post_updates``: the distinct history entry count and last update per titled post.

    Each micro-batch upserts only the changed rows of ``post_counts``. Titles are joined at read
    time, so micro-batches never scan the posts.
    """
    titles = (
        posts.where("title IS NOT NULL")
        .groupBy("post_id")
        .agg(F.max("title").alias("title"))
    )
    entries = history.where("post_id IS NOT NULL")
    # Dates bypass deduplication because an entry may be redelivered with a later date.
    ids_and_dates = (
        entries.select("post_id", "post_history_id")
        .distinct()
        .unionByName(
            entries.select("post_id", "creation_date"), allowMissingColumns=True
        )
    )
    counts = ids_and_dates.groupBy("post_id").agg(
        F.count("post_history_id").alias("update_count"),
        F.max("creation_date").alias("last_update"),
    )
    job.upsert("post_counts", counts, ["post_id"])
    job.view("post_updates", lambda: titles.join(job.table("post_counts"), "post_id"))


def _parse_comment_files(files: DataFrame) -> DataFrame:
    """Return one row per array element or malformed file.

    ``reason`` and ``raw`` are null for valid comments.
    """
    records = json_arrays.with_variants(
        ParsedFeed.of_files(files, COMMENTS_FEED).records
    )
    return parse_comments(records, "*").selectExpr(
        *COMMENT_COLUMNS,
        "path",
        "record_no",
        "IF(comment_id IS NULL, coalesce(reason, 'no_id'), NULL) AS reason",
        "IF(comment_id IS NULL, raw, NULL) AS raw",
    )
