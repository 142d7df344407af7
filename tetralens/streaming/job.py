"""Run streaming queries into tables, with checkpoints so that a stopped job can resume."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tetralens.operators.frames import create_literal_df
from tetralens.session import settings
from tetralens.sources.filesystem import exists, create_owned_folder, publish_folder
from tetralens.sources.scratch import scratch_scope
from tetralens.streaming.arrivals import read_parquet_stream
from tetralens.streaming.upsert_table import UpsertTable

# Each default applies only if the session does not set that key.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_INTERVAL_SECONDS = 1


class StreamJob:
    """The streaming queries of one job, with their tables and checkpoints in one shared folder.

    Restarting a job on the same folder resumes from its checkpoints. Without a trigger
    ``interval``, such as ``"1 minute"``, it processes the available input and then stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot be changed after
    the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._settings = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions is not None:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        self._queries: list[StreamingQuery] = []
        self._readers: dict[str, Callable[[], DataFrame]] = {}

    def append(self, name: str, stream_df: DataFrame) -> None:
        """Start appending a stream to the table ``name`` with exactly-once semantics."""
        path = f"{self._folder}/{name}"
        self._start(name, stream_df.writeStream.format("parquet").option("path", path))
        self._readers[name] = lambda: self._spark.read.schema(stream_df.schema).parquet(
            path
        )

    def relay(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append a stream to the table ``name``, and return that table as a stream.

        Downstream queries can share the returned stream without each recomputing its rows.
        """
        self.append(name, stream_df)
        return self._follow_own_table(name, stream_df.schema)

    def relay_batches(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like ``relay``, but apply ``transform`` to each micro-batch.

        Use this for operations that streams don't support, such as regrouping. Each batch is
        written to a hidden temporary folder and then renamed; replayed batches are skipped.
        """
        path = f"{self._folder}/{name}"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_folder = f"{path}/{batch_id:012d}"
            temp_folder = f"{path}/_draft-{uuid4().hex}"
            if not exists(self._spark, batch_folder):
                with scratch_scope():
                    transform(batch_df).write.parquet(temp_folder)
                publish_folder(self._spark, temp_folder, batch_folder)

        with scratch_scope():
            schema = transform(
                create_literal_df(self._spark, [], stream_df.schema.toDDL())
            ).schema
        create_owned_folder(self._spark, path)
        self._start(name, stream_df.writeStream.foreachBatch(write_batch))
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        self._readers[name] = lambda: reader.parquet(path)
        return self._follow_own_table(name, schema)

    def upsert(self, name: str, aggregates: DataFrame, keys: Sequence[str]) -> None:
        """Start upserting the results of a streaming aggregation into the table ``name``."""
        table = UpsertTable(
            self._spark, f"{self._folder}/{name}", aggregates.schema, keys
        )
        self._start(
            name, aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        self._readers[name] = table.read

    def view(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register the view ``name``, which ``reader`` derives from other tables on demand."""
        self._readers[name] = reader

    def table(self, name: str) -> DataFrame:
        """Return the current contents of one of the job's tables."""
        return self._readers[name]()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [
                    query.awaitTermination(_POLL_INTERVAL_SECONDS)
                    for query in self._queries
                ]
            ):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries; any in-progress micro-batch is replayed on restart."""
        for query in self._queries:
            query.stop()

    def _follow_own_table(self, name: str, schema: StructType) -> DataFrame:
        if "availableNow" in self._trigger:
            # An availableNow query only sees data present at startup, so wait for upstream queries.
            self.wait()
        return read_parquet_stream(self._spark, f"{self._folder}/{name}", schema)

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        checkpointed = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        )
        # A query copies the session's configuration when it starts.
        with settings(self._spark, self._settings):
            self._queries.append(checkpointed.trigger(**self._trigger).start())
