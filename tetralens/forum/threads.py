"""Question reports: answer rates by tag, time to first answer, revisions and comment sentiment.

Duplicate input rows do not affect any of these reports.
"""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.forum.metrics import filter_flag_votes, questions
from tetralens.forum.schema import ANSWER, REVISION_TYPES
from tetralens.functions.dates import seconds_between
from tetralens.functions.numeric import percent
from tetralens.operators.ranking import exact_quantiles
from tetralens.operators.skew import lookup_join
from tetralens.reviews.sentiment import is_negative, mean_score, with_sentiment
from tetralens.sources.scratch import materialize


def tag_question_health(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute accepted-answer and no-answer rates for each tag used on a question.

    ``tag_id`` is null for tags with no match in ``tags``.
    """
    question_tags = (
        questions(posts)
        .where("post_id IS NOT NULL")
        .selectExpr(
            "explode(regexp_extract_all(tags, '<([^<>]+)>')) AS tag_name",
            "post_id",
            "accepted_answer_id IS NOT NULL AS accepted",
            "answer_count = 0 AS unanswered",
        )
    )
    tag_stats = (
        question_tags.groupBy("tag_name", "post_id")
        .agg(
            F.bool_or("accepted").alias("accepted"),
            F.bool_or("unanswered").alias("unanswered"),
        )
        .groupBy("tag_name")
        .agg(
            F.count("*").alias("questions"),
            percent(F.count_if("accepted"), F.count("*")).alias("accepted_answer_pct"),
            percent(F.count_if("unanswered"), F.count("*")).alias("no_answer_pct"),
        )
    )
    tag_lookup = tags.groupBy("tag_name").agg(F.min("tag_id").alias("tag_id"))
    return tag_stats.join(tag_lookup, "tag_name", "left").select(
        "tag_name", "tag_id", "questions", "accepted_answer_pct", "no_answer_pct"
    )


def answer_delay_by_year(posts: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of time to first answer by question year.

    Answers dated before their question are ignored.
    """
    question_times = (
        questions(posts)
        .where("post_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy("post_id")
        .agg(F.min("creation_date").alias("asked_at"))
    )
    answers = posts.where(F.col("post_type_id") == ANSWER).selectExpr(
        "parent_id AS post_id", "creation_date AS answered_at"
    )
    first_answers = (
        lookup_join(answers.distinct(), question_times, ["post_id"], keys_like=answers)
        .where("answered_at >= asked_at")
        .groupBy("post_id")
        .agg(F.min("answered_at").alias("answered_at"))
    )
    delay_minutes = seconds_between("asked_at", "answered_at").cast("double") / 60
    delays = materialize(
        question_times.join(first_answers, "post_id", "left").select(
            F.year("asked_at").alias("year"), delay_minutes.alias("minutes")
        )
    )
    counts = delays.groupBy("year").agg(
        F.count("*").alias("questions"), F.count("minutes").alias("answered")
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    return counts.join(
        exact_quantiles(delays, "minutes", quantiles, ["year"]), "year", "left"
    )


def post_latest_revision(history: DataFrame) -> DataFrame:
    """Return each post's latest title, body and tags, breaking ties by highest history ID."""
    history_type = F.col("post_history_type_id")
    revisions = history.where(
        history_type.isin(*chain(*REVISION_TYPES.values()))
    ).where("post_id IS NOT NULL AND creation_date IS NOT NULL")
    version = F.struct("creation_date", "post_history_id", "text")
    latest_values = revisions.groupBy("post_id").agg(
        *[
            F.max(F.when(history_type.isin(*type_ids), version))["text"].alias(field)
            for field, type_ids in REVISION_TYPES.items()
        ]
    )
    # Aggregate separately: adding a distinct count above would shuffle the text of every revision.
    counts = revisions.groupBy("post_id").agg(
        F.count_distinct("post_history_id").alias("revisions"),
        F.max("creation_date").alias("last_revised"),
    )
    return latest_values.join(counts, "post_id")


def comment_sentiment_by_post(
    comments: DataFrame, votes: DataFrame, word_list: DataFrame
) -> DataFrame:
    """Aggregate the sentiment of deduplicated comments per post and mark flagged posts."""
    deduped_comments = (
        comments.where("post_id IS NOT NULL").distinct().select("post_id", "text")
    )
    post_sentiment = (
        with_sentiment(deduped_comments, "text", word_list)
        .groupBy("post_id")
        .agg(
            F.count("*").alias("comment_count"),
            mean_score().alias("avg_score"),
            F.count_if(is_negative()).alias("negative_comments"),
        )
    )
    flagged_posts = (
        filter_flag_votes(votes)
        .select("post_id")
        .distinct()
        .withColumn("flagged", F.lit(True))
    )
    return post_sentiment.join(flagged_posts, "post_id", "left").fillna(
        False, "flagged"
    )


def question_features(posts: DataFrame) -> DataFrame:
    """Build five classifier features per question; ``label`` is 1 if it has an accepted answer."""
    features = {
        "score": "score",
        "view_count": "view_count",
        "comment_count": "comment_count",
        "title_length": "length(title)",
        "body_length": "length(body)",
    }
    return (
        questions(posts)
        .where("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(
            *[
                F.expr(f"coalesce(max({expr}), 0D) AS {name}")
                for name, expr in features.items()
            ],
            F.expr("IF(count(accepted_answer_id) > 0, 1, 0) AS label"),
        )
    )
