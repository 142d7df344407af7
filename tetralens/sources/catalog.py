"""Create, clone and swap Parquet tables in the session catalog.

Parquet tables can't be updated in place. Changes are written to a working table, which is then
renamed to replace the original, so a failure at any step leaves either the old rows or the new
rows, never a mix. Only one job may write to a table at a time.
"""

import re
from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tetralens.functions.quoting import sql_name, sql_string
from tetralens.sources.filesystem import list_child_names
from tetralens.sources.scratch import is_local_mode, create_scratch_folder


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it doesn't exist. Fail if its location holds unregistered files."""
    if spark.catalog.databaseExists(database):
        return
    folder = (
        location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
    )
    if re.match("file:.*/spark-warehouse/", folder) and not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to a folder that every executor can reach"
        )
    if list_child_names(spark, folder):
        raise FileExistsError(
            f"{folder} holds files, but the catalog has no database {database}. To work on it from "
            "more than one application, use a lasting catalog such as a Hive metastore."
        )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string(folder)}")


def scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database whose files are deleted when the application exits."""
    database = f"scratch_{uuid4().hex}"
    create_database(spark, database, create_scratch_folder(spark))
    return database


def create_table(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Create an empty table with a nullable copy of the schema of ``df``, unless it exists."""
    schema_ddl = df.schema.toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({sql_name(partition_by)})" if partition_by else ""
    )
    df.sparkSession.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {partition_clause}"
    )


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by position and creating the table if needed.

    The table is registered before any file is written, so an interrupted write leaves no orphaned
    files that would block a retry.
    """
    create_table(df, table)
    df.write.insertInto(table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a table with the rows of ``df`` and return a DataFrame that reads it."""
    drop_table(df.sparkSession, table)
    append_rows(df, table)
    return df.sparkSession.table(table)


def append_missing(df: DataFrame, table: str) -> None:
    """Idempotently append the rows that are not already in a table, creating it if needed."""
    create_table(df, table)
    df.exceptAll(df.sparkSession.table(table)).write.insertInto(table)


def replace_partition(df: DataFrame, table: str, column: str, value: int) -> None:
    """Overwrite one partition with ``df``, creating the table if needed."""
    create_table(df.selectExpr("*", f"{value:d} AS {sql_name(column)}"), table, column)
    df.sparkSession.sql(
        f"INSERT OVERWRITE {table} PARTITION ({sql_name(column)} = {value:d}) TABLE {{rows}}",
        rows=df,
    )


def replace_partitions(
    df: DataFrame, table: str, column: str, values: Collection[str]
) -> None:
    """Drop the given partitions and append ``df``, whose last column must be the partition key."""
    create_table(df, table, column)
    partition_specs = ", ".join(
        f"PARTITION ({sql_name(column)} = {sql_string(value)})" for value in values
    )
    df.sparkSession.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition_specs}")
    df.write.insertInto(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def clone_table(spark: SparkSession, source: str, target: str) -> None:
    """Create or replace ``target`` as a deep copy of ``source``."""
    replace_table(spark.table(source), target)


def add_column(spark: SparkSession, table: str, name: str, type_name: str) -> None:
    """Add a column if it doesn't exist. Existing rows read as null; no files are rewritten."""
    if name not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMN {sql_name(name)} {type_name}")


def update_table(
    spark: SparkSession, table: str, assignments: Mapping[str, Column]
) -> None:
    """Update existing columns in every row, casting values to the declared column types."""
    recover_table(spark, table)
    df = spark.table(table)
    updates = {
        name: value.cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    rewrite_table(df.withColumns(updates), table)


def rewrite_table(df: DataFrame, table: str) -> None:
    """Overwrite a table with ``df``, which may itself read from that table."""
    replace_table(df, working_table_name(table))
    promote_table(df.sparkSession, working_table_name(table), table)


def promote_table(spark: SparkSession, working: str, production: str) -> None:
    """Replace ``production`` with ``working``, rolling back if the swap fails."""
    recover_table(spark, production)
    rename_table(spark, production, backup_table_name(production))
    try:
        rename_table(spark, working, production)
    finally:
        recover_table(spark, production)


def recover_table(spark: SparkSession, table: str) -> None:
    """Clean up after a table swap: drop the backup if the swap succeeded, otherwise restore it."""
    backup = backup_table_name(table)
    if not spark.catalog.tableExists(backup):
        return
    if spark.catalog.tableExists(table):
        drop_table(spark, backup)
    else:
        rename_table(spark, backup, table)


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table within its database."""
    spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")


def working_table_name(table: str) -> str:
    """Return the name reserved for a table's working copy."""
    return f"{table}__working"


def backup_table_name(table: str) -> str:
    """Return the name reserved for a table's backup during a swap."""
    return f"{table}__backup"
