"""Schemas of the tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from tetralens.sources.tables import read_table

TABLE_COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table, selecting the columns declared in ``TABLE_COLUMNS``."""
    return read_table(spark, folder, table_name, TABLE_COLUMNS[table_name])
