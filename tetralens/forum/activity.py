"""Forum user activity and retention reports. Duplicate rows do not affect the user metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tetralens.forum.schema import ANSWER, BADGE_CLASSES, EDIT_TYPES, QUESTION
from tetralens.functions.dates import years_between
from tetralens.functions.numeric import percent
from tetralens.operators.sessions import sessionize


def user_activity_profile(
    users_df: DataFrame,
    posts_df: DataFrame,
    history_df: DataFrame,
    badges_df: DataFrame,
) -> DataFrame:
    """Return post, edit and badge counts and the first and last action time for each user.

    Inactive users are included. Each table is aggregated to one row per user before joining, so
    highly active accounts cause no join skew.
    """
    post_type_names = {QUESTION: "questions", ANSWER: "answers"}
    badge_class_names = {code: label.lower() for code, label in BADGE_CLASSES.items()}
    user_posts_df = posts_df.withColumnRenamed("owner_user_id", "user_id")
    edits_df = (
        history_df.where(F.col("post_history_type_id").isin(*EDIT_TYPES))
        .groupBy("user_id")
        .agg(
            F.count_distinct("post_history_id").alias("edits"),
            F.count_distinct("post_id").alias("posts_edited"),
        )
    )
    action_times_df = (
        user_posts_df.select("user_id", "creation_date")
        .union(history_df.select("user_id", "creation_date"))
        .groupBy("user_id")
        .agg(
            F.min("creation_date").alias("first_action"),
            F.max("creation_date").alias("last_action"),
        )
    )
    profile_df = users_df.select("user_id").where("user_id IS NOT NULL").distinct()
    for metrics_df in (
        _count_distinct_ids_by_type(
            user_posts_df, "post_id", "post_type_id", post_type_names
        ),
        edits_df,
        _count_distinct_ids_by_type(
            badges_df, "badge_id", "class_code", badge_class_names
        ),
        action_times_df,
    ):
        profile_df = profile_df.join(metrics_df, "user_id", "left")
    return profile_df.fillna(0)


def cohort_retention(users_df: DataFrame) -> DataFrame:
    """Count the users in each signup-year cohort retained after 0, 1, 2, ... calendar years."""
    user_dates_df = (
        users_df.groupBy("user_id")
        .agg(
            F.min("creation_date").alias("joined"),
            F.max("last_access_date").alias("last_seen"),
        )
        .dropna()
    )
    tenure_counts_df = user_dates_df.groupBy(
        F.year("joined").alias("cohort_year"),
        F.greatest(years_between("joined", "last_seen"), F.lit(0))
        .cast("int")
        .alias("tenure"),
    ).count()
    retention_df = (
        tenure_counts_df.withColumn(
            "years_since", F.explode(F.sequence(F.lit(0), "tenure"))
        )
        .groupBy("cohort_year", "years_since")
        .agg(F.sum("count").alias("retained_users"))
    )
    cohort_users = F.max("retained_users").over(Window.partitionBy("cohort_year"))
    return retention_df.select(
        "cohort_year",
        "years_since",
        cohort_users.alias("cohort_users"),
        "retained_users",
    ).withColumn("retained_pct", percent("retained_users", "cohort_users"))


def edit_sessions(
    history_df: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize post history per user, starting a new session after inactivity over ``gap``."""
    count_columns = {"actions": "post_history_id", "posts_touched": "post_id"}
    return sessionize(history_df, "user_id", "creation_date", gap, count_columns)


def approx_active_users(history_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct users per month, per year and overall in a single scan.

    Monthly HyperLogLog sketches are merged into the longer periods. With 14 bits a sketch takes
    8 kB and has a standard error under 1%.
    """
    monthly_df = (
        history_df.where("user_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy(
            F.year("creation_date").alias("year"),
            F.month("creation_date").alias("month"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("user_id", sketch_bits).alias("users"),
        )
    )
    periods = F.expr(
        "array(printf('%04d-%02d', year, month), printf('%04d', year), 'all')"
    )
    return (
        monthly_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
    )


def _count_distinct_ids_by_type(
    df: DataFrame, id_column: str, type_column: str, type_names: dict[int, str]
) -> DataFrame:
    type_code = F.col(type_column)
    return (
        df.where(type_code.isin(*type_names) & F.col(id_column).isNotNull())
        .select("user_id", type_column, id_column)
        .distinct()
        .groupBy("user_id")
        .agg(
            *[
                F.count_if(type_code == code).alias(name)
                for code, name in type_names.items()
            ]
        )
    )
