"""Core forum metrics. Input rows are not deduplicated, so duplicates are included in counts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralens.forum.schema import FLAG_VOTES, QUESTION
from tetralens.functions.dates import years_between
from tetralens.functions.numeric import percent
from tetralens.operators.ranking import top_k

TENURE_COLUMN = "years_of_activity"


def tenure() -> Column:
    """Return the number of calendar years between account creation and last access."""
    return years_between("creation_date", "last_access_date")


def veteran_users(users: DataFrame, min_years: int = 7) -> DataFrame:
    """Return users whose precomputed tenure is at least ``min_years``."""
    return users.where(F.col(TENURE_COLUMN) >= min_years)


def user_count(users: DataFrame) -> DataFrame:
    """Count user profiles, including inactive ones."""
    return users.agg(F.count("*").alias("num_users"))


def top_reputation(users: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` distinct (display name, reputation) pairs by reputation."""
    distinct_pairs = users.select("display_name", "reputation").distinct()
    return top_k(distinct_pairs, "reputation", ["display_name"], k)


def users_per_year(users: DataFrame) -> DataFrame:
    """Count users by signup year."""
    return _count_by_creation_year(users, "user_id", "user_count")


def recent_access_pct(users: DataFrame, since: str = "2023-01-01") -> DataFrame:
    """Return the percentage of users whose last access is at or after ``since``.

    Users with a null last access date count as not recent.
    """
    is_recent = F.col("last_access_date") >= F.lit(since).cast("timestamp_ntz")
    return _percent_matching(
        users.where("user_id IS NOT NULL"), is_recent, "recent_access_percentage"
    )


def filter_badges_by_class(badges: DataFrame, badge_class: str = "Gold") -> DataFrame:
    """Filter badge awards by their decoded class label."""
    return badges.where(F.col("class") == badge_class)


def gold_badge_counts(badges: DataFrame, badge_class: str = "Gold") -> DataFrame:
    """Count awards per badge in the given class, sorted by count descending."""
    return (
        filter_badges_by_class(badges, badge_class)
        .groupBy(F.col("name").alias("badge_name"))
        .agg(F.count("*").alias("badge_count"))
        .orderBy(F.desc("badge_count"), F.asc_nulls_last("badge_name"))
    )


def top_badge_earners(badges: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by total badge count; null user IDs are ranked as one group."""
    counts = badges.groupBy("user_id").agg(F.count("*").alias("badge_count"))
    return top_k(counts, "badge_count", ["user_id"], k)


def post_date_range(posts: DataFrame) -> DataFrame:
    """Return the earliest and latest post creation timestamps."""
    return posts.agg(
        F.min("creation_date").alias("first_post_date"),
        F.max("creation_date").alias("recent_post_date"),
    )


def posts_per_year(posts: DataFrame) -> DataFrame:
    """Count posts of all types by creation year."""
    return _count_by_creation_year(posts, "post_id", "post_count")


def accepted_answer_pct(posts: DataFrame) -> DataFrame:
    """Return the percentage of questions with a non-null ``accepted_answer_id``."""
    has_accepted_answer = F.col("accepted_answer_id").isNotNull()
    return _percent_matching(
        questions(posts), has_accepted_answer, "accepted_answer_pct"
    )


def no_answer_pct(posts: DataFrame) -> DataFrame:
    """Return the percentage of questions with zero answers; a null count is not treated as zero."""
    return _percent_matching(
        questions(posts), F.col("answer_count") == 0, "no_answer_pct"
    )


def most_edited_posts(posts: DataFrame, history: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` titled posts by number of history entries of any type."""
    titled_posts = posts.where("title IS NOT NULL")
    counts = _count_history_join_rows(
        history, titled_posts, "post_id", "title", "update_count"
    )
    return top_k(counts, "update_count", ["post_id", "title"], k)


def top_commenters(history: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` display names by number of post history comments.

    Users who share a display name are aggregated together.
    """
    commented_history = history.where("comment IS NOT NULL")
    counts = (
        _count_history_join_rows(
            commented_history, users, "user_id", "display_name", "notes"
        )
        .groupBy("display_name")
        .agg(F.sum("notes").alias("comment_count"))
    )
    return top_k(counts, "comment_count", ["display_name"], k)


def flagged_posts(
    votes: DataFrame, vote_types: Collection[int] = FLAG_VOTES
) -> DataFrame:
    """Count distinct posts with a spam or offensive vote."""
    return filter_flag_votes(votes, vote_types).agg(
        F.count_distinct("post_id").alias("distinct_posts")
    )


def questions(posts: DataFrame) -> DataFrame:
    """Filter posts to questions."""
    return posts.where(F.col("post_type_id") == QUESTION)


def filter_flag_votes(
    votes: DataFrame, vote_types: Collection[int] = FLAG_VOTES
) -> DataFrame:
    """Filter votes to those that flag a post for moderation."""
    return votes.where(F.col("vote_type_id").isin(*vote_types))


def _count_by_creation_year(
    df: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    return (
        df.groupBy(F.year("creation_date").alias("year"))
        .agg(F.count(id_column).alias(output_column))
        .orderBy(F.asc_nulls_last("year"))
    )


def _percent_matching(
    df: DataFrame, condition: Column, output_column: str
) -> DataFrame:
    return df.agg(percent(F.count_if(condition), F.count("*")).alias(output_column))


def _count_history_join_rows(
    history: DataFrame,
    dim_df: DataFrame,
    join_key: str,
    label_column: str,
    output_column: str,
) -> DataFrame:
    """Count the history entries an inner join on ``join_key`` would produce per key and label.

    Both sides are pre-aggregated and their counts multiplied. This avoids materializing the full
    join, and a hot key shuffles only one row per task.
    """
    history_counts = history.groupBy(join_key).agg(
        F.count("post_history_id").alias("entries")
    )
    dim_counts = dim_df.groupBy(join_key, label_column).agg(
        F.count("*").alias("copies")
    )
    return dim_counts.join(history_counts, join_key).selectExpr(
        join_key, label_column, f"copies * entries AS {output_column}"
    )
