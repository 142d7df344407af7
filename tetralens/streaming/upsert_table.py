"""A keyed Parquet table for streaming upserts, with write cost proportional to the changes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tetralens.operators.frames import create_literal_df
from tetralens.sources.filesystem import (
    list_child_names,
    create_owned_folder,
    remove_owned_folder,
)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored by micro-batch; readers see the latest row for each key.

    Files are immutable. Replaying a batch after a restart is idempotent, because it appends the
    same rows under the same batch id. Every ``snapshot_every``-th batch writes a full snapshot,
    so readers only need the folders from one snapshot onward. Folders older than the previous
    snapshot are then deleted, provided this application wrote them.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    snapshot_every: int = 20

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changed rows, or a full snapshot when one is due."""
        df = changes.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        kind = "changes"
        if batch_id and batch_id % self.snapshot_every == 0:
            df = self._latest(self._versions(changes.sparkSession).union(df))
            kind = "snapshot"
        folder = f"{self.folder}/{batch_id:012d}-{kind}"
        create_owned_folder(self.spark, folder)
        df.write.mode("append").parquet(folder)
        if kind == "snapshot":
            self._expire(before=batch_id - self.snapshot_every)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._versions(self.spark)).drop("_batch")

    def _batch_folders(self) -> list[str]:
        names = list_child_names(self.spark, self.folder)
        return sorted(
            name for name in names if re.fullmatch(r"\d+-(changes|snapshot)", name)
        )

    def _expire(self, before: int) -> None:
        names = self._batch_folders()
        snapshot_name = f"{before:012d}-snapshot"
        for name in (
            names[: names.index(snapshot_name)] if snapshot_name in names else ()
        ):
            remove_owned_folder(self.spark, f"{self.folder}/{name}")

    def _versions(self, spark: SparkSession) -> DataFrame:
        names = self._batch_folders()
        # A snapshot is only known to be complete once a later batch has started.
        snapshot_indices = [
            i for i, name in enumerate(names[:-1]) if name.endswith("snapshot")
        ]
        paths = [
            f"{self.folder}/{name}"
            for name in names[max(snapshot_indices, default=0) :]
        ]
        schema = f"{self.schema.toNullable().toDDL()}, _batch bigint"
        if not paths:
            return create_literal_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct("*"), "_batch").alias("row")
        )
        return latest.select("row.*")
