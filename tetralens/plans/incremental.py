"""Exactly-once incremental loading of new files from a delimited feed.

Uses four tables, each partitioned by ``load_run``: the target table, ``<table>_rejects``,
``<table>_files`` (the paths loaded by each run) and ``<table>_runs`` (the commit log). A run is
committed only once its single row is in the commit log. Retrying a failed run reuses its number
and overwrites its partitions, so no record is lost or duplicated.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tetralens.forum.feeds import ParsedFeed
from tetralens.forum.schema import FEED_FOLDERS
from tetralens.operators.frames import create_literal_df
from tetralens.session import run_concurrently
from tetralens.sources.catalog import replace_partition
from tetralens.sources.scratch import materialize, release
from tetralens.sources.stage import is_in_feed, read_stage

RUN_COLUMN = "load_run"


def load_new_files(
    spark: SparkSession,
    stage: str,
    feed: str,
    table: str,
    arrived_before: datetime | None = None,
) -> int:
    """Append the feed's files that no earlier run has loaded, and return the file count.

    Files are identified by path only: identical content under a new path is loaded again, and a
    new path is loaded regardless of its age. Rows include ``source_path`` and ``load_run``.
    """
    files = read_stage(spark, stage).where(is_in_feed(feed, FEED_FOLDERS))
    if arrived_before is not None:
        files = files.where(F.col("modified_at") < arrived_before.isoformat())
    run_id = _get_last_completed_run(spark, table) + 1
    manifest = files.select("path", "modified_at")
    if run_id > 1:
        loaded_files = spark.table(f"{table}_files").where(F.col(RUN_COLUMN) < run_id)
        manifest = manifest.join(loaded_files, "path", "left_anti")
    manifest = materialize(manifest)
    file_count, min_modified_at = manifest.selectExpr(
        "count(*)", "string(min(modified_at))"
    ).first()

    # The timestamp filter is pushed down to the scan, so older loaded files are not read again.
    new_files = files.where(F.col("modified_at") >= min_modified_at).join(
        manifest, "path", "left_semi"
    )
    with ParsedFeed.of_files(new_files, feed) as parsed:
        replace_partition(parsed.rows("path AS source_path"), table, RUN_COLUMN, run_id)
        audit_tables = {
            f"{table}_rejects": parsed.rejects(),
            f"{table}_files": manifest,
        }
        write_partition = partial(replace_partition, column=RUN_COLUMN, value=run_id)
        run_concurrently(
            spark,
            [partial(write_partition, df, name) for name, df in audit_tables.items()],
        )
    release(manifest)
    commit_df = create_literal_df(spark, [(file_count,)], "file_count bigint")
    replace_partition(commit_df, f"{table}_runs", RUN_COLUMN, run_id)
    return file_count


def _get_last_completed_run(spark: SparkSession, table: str) -> int:
    if not spark.catalog.tableExists(f"{table}_runs"):
        return 0
    return spark.table(f"{table}_runs").agg(F.max(RUN_COLUMN)).first()[0] or 0
