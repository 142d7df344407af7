"""Read and write folders of Parquet tables used as job inputs and outputs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tetralens.functions.quoting import sql_schema
from tetralens.session import run_concurrently
from tetralens.sources.filesystem import list_child_names


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table ``name`` in ``folder``. Pass ``column_types`` to skip schema inference."""
    reader = (
        spark.read
        if column_types is None
        else spark.read.schema(sql_schema(column_types))
    )
    return reader.parquet(table_path(folder, name))


class ResultFolder:
    """The output folder of a single job run.

    The folder must be new or empty, so a job never overwrites data and all tables in the folder
    come from the same run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if list_child_names(spark, folder):
            raise FileExistsError(
                f"The output folder {folder} is not empty; name a new one"
            )
        self._spark = spark
        self.folder = folder

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return a scan of it, so that downstream steps don't recompute it."""
        path = table_path(self.folder, name)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return a scan of each."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._spark, writes), strict=True))
