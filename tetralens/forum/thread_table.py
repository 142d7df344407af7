"""Build a table with one row per thread, where a thread is a question and its answers.

All counts are of distinct IDs, so duplicate rows do not affect the result. IDs are deduplicated
before the per-thread aggregation, which spreads even a heavily skewed thread across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.forum.schema import ANSWER, DOWN_VOTE, EDIT_TYPES, QUESTION, UP_VOTE
from tetralens.operators.frames import union_all
from tetralens.operators.skew import lookup_join
from tetralens.sources.scratch import materialize

_COUNT_COLUMNS = (
    "comments",
    "up_votes",
    "down_votes",
    "edits",
    "participants",
    "linked_from",
)


def question_threads(
    posts: DataFrame,
    comments: DataFrame,
    votes: DataFrame,
    history: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Return the answer count, activity counts and top answer for each ``question_id``.

    ``participants`` counts users who own, commented on or edited a post in the thread, and
    ``linked_from`` counts other posts that link to the question. The top answer has the highest
    net score (upvotes minus downvotes), with ties broken by lowest ID.
    """
    thread_posts = materialize(_assign_posts_to_threads(posts))
    vote_facts = votes.where(F.col("vote_type_id").isin(UP_VOTE, DOWN_VOTE)).selectExpr(
        "post_id", f"IF(vote_type_id = {UP_VOTE}, 'up_votes', 'down_votes')", "vote_id"
    )
    edits = history.where(F.col("post_history_type_id").isin(*EDIT_TYPES))
    sources = [
        vote_facts,
        posts.selectExpr("post_id", "'participants'", "owner_user_id"),
        comments.selectExpr(
            "post_id", "stack(2, 'comments', comment_id, 'participants', user_id)"
        ),
        edits.selectExpr(
            "post_id", "stack(2, 'edits', post_history_id, 'participants', user_id)"
        ),
        links.selectExpr(
            "related_post_id", "'linked_from'", "nullif(post_id, related_post_id)"
        ),
    ]
    raw_facts = union_all(source.toDF("post_id", "kind", "id") for source in sources)
    facts = materialize(raw_facts.dropna().distinct())
    counts = (
        lookup_join(facts, thread_posts, ["post_id"])
        .where("kind != 'linked_from' OR post_id = question_id")
        .select("question_id", "kind", "id")
        .distinct()
        .groupBy("question_id")
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in _COUNT_COLUMNS]
        )
    )
    threads = (
        _aggregate_answers(thread_posts, facts)
        .join(counts, "question_id", "left")
        .fillna(0, _COUNT_COLUMNS)
    )
    return threads.select("question_id", "answers", *_COUNT_COLUMNS, "top_answer_id")


def _assign_posts_to_threads(posts: DataFrame) -> DataFrame:
    """Map each post to a thread: its own ID for a question, its lowest parent ID for an answer."""
    parent_id_sql = f"min(parent_id) FILTER (WHERE post_type_id = {ANSWER})"
    thread_id_sql = (
        f"IF(any(post_type_id = {QUESTION}), post_id, nullif({parent_id_sql}, post_id))"
    )
    return (
        posts.groupBy("post_id")
        .agg(F.expr(thread_id_sql).alias("question_id"))
        .dropna()
    )


def _aggregate_answers(thread_posts: DataFrame, facts: DataFrame) -> DataFrame:
    net_scores = (
        facts.where("kind IN ('up_votes', 'down_votes')")
        .groupBy("post_id")
        .agg(F.expr("sum(IF(kind = 'up_votes', 1, -1)) AS balance"))
    )
    sort_key_sql = (
        "IF(post_id != question_id, struct(-zeroifnull(balance), post_id), NULL)"
    )
    return (
        thread_posts.join(net_scores, "post_id", "left")
        .groupBy("question_id")
        .agg(
            F.expr("any(post_id = question_id) AS has_question"),
            F.expr("count_if(post_id != question_id) AS answers"),
            F.expr(f"min({sort_key_sql}).post_id AS top_answer_id"),
        )
        .where("has_question")
    )
