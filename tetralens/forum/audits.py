"""Data quality checks on the loaded tables, which indicate how reliable the key metrics are."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralens.forum.schema import ANSWER, DOWN_VOTE, UP_VOTE
from tetralens.functions.hashing import row_fingerprint
from tetralens.functions.quoting import sql_string
from tetralens.operators.frames import union_all

# Maps each primary key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "forum_users.user_id": (
        "posts.owner_user_id",
        "posts.last_editor_user_id",
        "post_history.user_id",
        "badges.user_id",
    ),
    "posts.post_id": (
        "posts.parent_id",
        "posts.accepted_answer_id",
        "post_history.post_id",
        "post_links.post_id",
        "post_links.related_post_id",
        "votes.post_id",
    ),
}


def key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null IDs, duplicate rows and IDs with conflicting rows in each table.

    The first column is treated as the primary key. Rows are compared by fingerprint to avoid
    shuffling text columns.
    """
    return union_all(_audit_primary_key(name, df) for name, df in tables.items())


def foreign_key_audit(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, Sequence[str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the null, matched and orphaned values in each foreign key column.

    The inner joins used by the metrics silently drop orphaned rows.
    """
    return union_all(
        _audit_foreign_keys(tables, *relation) for relation in foreign_keys.items()
    )


def post_counter_audit(posts_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Return the posts whose stored score or answer count differs from the recomputed value.

    Votes and answers are deduplicated, and a null counter is never reported as a mismatch.
    """
    valid_posts_df = posts_df.where("post_id IS NOT NULL")
    stored_counters_df = valid_posts_df.groupBy("post_id").agg(
        F.max("score").alias("stored_score"),
        F.max("answer_count").alias("stored_answers"),
    )
    vote_scores_df = (
        votes_df.where(
            f"vote_type_id IN ({UP_VOTE}, {DOWN_VOTE}) AND vote_id IS NOT NULL"
        )
        .selectExpr(
            "post_id", "vote_id", f"IF(vote_type_id = {UP_VOTE}, 1, -1) AS direction"
        )
        .distinct()
        .groupBy("post_id")
        .agg(F.sum("direction").alias("vote_score"))
    )
    answer_counts_df = (
        valid_posts_df.where(F.col("post_type_id") == ANSWER)
        .selectExpr("parent_id AS post_id", "post_id AS answer_id")
        .groupBy("post_id")
        .agg(F.count_distinct("answer_id").alias("found_answers"))
    )
    return (
        stored_counters_df.join(vote_scores_df, "post_id", "left")
        .join(answer_counts_df, "post_id", "left")
        .fillna(0, ["vote_score", "found_answers"])
        .where("stored_score != vote_score OR stored_answers != found_answers")
        .select(
            "post_id", "stored_score", "vote_score", "stored_answers", "found_answers"
        )
    )


def _audit_primary_key(table_name: str, df: DataFrame) -> DataFrame:
    id_column, *value_columns = df.columns
    fingerprint = row_fingerprint(value_columns)
    return (
        df.withColumns(fingerprint)
        .groupBy(F.col(id_column).alias("id"), *fingerprint)
        .count()
        .groupBy("id")
        .agg(F.expr("sum(count) AS copies"), F.expr("count(*) AS versions"))
        .selectExpr(
            f"{sql_string(table_name)} AS table_name",
            "zeroifnull(sum(copies)) AS row_count",
            "zeroifnull(sum(copies) FILTER (WHERE id IS NULL)) AS null_ids",
            "count(id) AS distinct_ids",
            "zeroifnull(sum(copies - versions)) AS repeated_rows",
            "count(id) FILTER (WHERE versions > 1) AS conflicting_ids",
        )
    )


def _audit_foreign_keys(
    tables: Mapping[str, DataFrame], primary_key: str, foreign_keys: Sequence[str]
) -> DataFrame:
    """Count each ID's occurrences per column in one aggregation; source 0 is the primary key."""
    id_dfs, count_exprs = [], []
    for index, name in enumerate([primary_key, *foreign_keys]):
        table, column = name.split(".")
        id_dfs.append(tables[table].selectExpr(f"{column} AS id", f"{index} AS source"))
        count_exprs.append(F.expr(f"count_if(source = {index}) AS uses_{index}"))
    is_orphan = "id IS NOT NULL AND uses_0 = 0"
    summary_exprs = [
        f"""struct(
            {sql_string(name)} AS source_column,
            sum(uses_{index}) FILTER (WHERE id IS NULL) AS null_rows,
            sum(uses_{index}) FILTER (WHERE id IS NOT NULL AND uses_0 > 0) AS matched_rows,
            sum(uses_{index}) FILTER (WHERE {is_orphan}) AS orphan_rows,
            count_if(uses_{index} > 0 AND {is_orphan}) AS orphan_ids)"""
        for index, name in enumerate(foreign_keys, 1)
    ]
    id_counts_df = union_all(id_dfs).groupBy("id").agg(*count_exprs)
    summary_df = id_counts_df.selectExpr(
        f"array({', '.join(summary_exprs)}) AS columns"
    )
    return summary_df.select(F.inline("columns")).fillna(0)
