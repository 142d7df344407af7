"""Users table maintenance. Changes are written to a working copy, then promoted to production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralens.forum.feeds import ParsedFeed
from tetralens.forum.metrics import TENURE_COLUMN, tenure
from tetralens.forum.schema import LAYOUTS
from tetralens.sources import catalog
from tetralens.sources.stage import read_stage

_FEED = "users"
_LAYOUT = LAYOUTS[_FEED]


def migrate_tenure(spark: SparkSession, table: str) -> DataFrame:
    """Add and backfill ``years_of_activity``, and return the table. Safe to retry if interrupted."""
    working_table = catalog.working_table_name(table)
    catalog.recover_table(spark, table)
    catalog.clone_table(spark, table, working_table)
    catalog.add_column(spark, working_table, TENURE_COLUMN, "bigint")
    catalog.update_table(spark, working_table, {TENURE_COLUMN: tenure()})
    catalog.promote_table(spark, working_table, table)
    return spark.table(table)


def upsert_users(spark: SparkSession, stage: str, table: str) -> DataFrame:
    """Upsert the staged user exports into the table, and return it with one row per user.

    Malformed records are appended to ``<table>_rejects``, and existing or staged rows with a null
    id to ``<table>_without_id``. Reprocessing the same files leaves user values unchanged.
    """
    catalog.recover_table(spark, table)
    existing_df = spark.table(table).select(*_LAYOUT.columns)
    with ParsedFeed.of_files(read_stage(spark, stage), _FEED) as parsed_feed:
        staged_df = parsed_feed.rows()
        catalog.append_missing(parsed_feed.rejects(), f"{table}_rejects")
        catalog.append_missing(
            existing_df.union(staged_df).where("user_id IS NULL"), f"{table}_without_id"
        )
        catalog.rewrite_table(merge_users(existing_df, staged_df), table)
    return spark.table(table)


def merge_users(existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the latest row per user, with tenure and an ``outcome``: inserted, updated or kept.

    All values come from the row with the latest ``last_access_date``. Ties prefer a staged row,
    then the greatest values in column order, so the result does not depend on file order.
    """
    value_cols = [
        name for name in _LAYOUT.columns if name not in ("user_id", "last_access_date")
    ]
    combined_df = existing_df.withColumn("staged", F.lit(False)).union(
        staged_df.withColumn("staged", F.lit(True))
    )
    latest_df = (
        combined_df.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max(F.struct("last_access_date", "staged", *value_cols)).alias("winner"),
            F.bool_and("staged").alias("is_new"),
        )
        .select("user_id", "winner.*", "is_new")
    )
    outcome = F.expr(
        "CASE WHEN is_new THEN 'inserted' WHEN staged THEN 'updated' ELSE 'kept' END"
    )
    return latest_df.select(
        *_LAYOUT.columns, tenure().alias(TENURE_COLUMN), outcome.alias("outcome")
    )
