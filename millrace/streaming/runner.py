"""Run a job's streaming queries, each with a checkpoint in the job's workspace."""

from collections.abc import Callable
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from millrace.files import BatchFolder
from millrace.session import default_settings
from millrace.sinks.exports import read_export, get_write_options
from millrace.sources.topics import Broker, from_messages, to_messages
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

# Reads the output that a streaming job has produced so far.
ResultFn = Callable[[], DataFrame]

DEFAULT_INTERVAL = "10 seconds"

# Unless overridden in the session: keep state off-heap in RocksDB, checkpoint only each batch's
# changelog, and skip the key lookup that row count tracking adds to every write.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Streams:
    """Manage the streaming queries of one job.

    Queries trigger every ``interval``; if it is None, they process the available data and stop.
    Messages are published to ``broker``, or to a folder if there is no broker.
    """

    def __init__(
        self,
        workspace: Workspace,
        interval: str | None = DEFAULT_INTERVAL,
        broker: Broker | None = None,
    ):
        self.workspace = workspace
        self.interval = interval
        self.broker = broker
        self.queries: list[StreamingQuery] = []

    @classmethod
    def catching_up(cls, workspace: Workspace) -> Self:
        """Create a runner whose queries process all available data and then stop."""
        return cls(workspace, interval=None)

    def run(self, start_fn: Callable[..., ResultFn], *sources) -> DataFrame:
        """Call ``start_fn(*sources, self)``, wait for its queries to end, and read its result."""
        try:
            read_result = start_fn(*sources, self)
            self.wait()
        finally:
            self.stop()
        return read_result()

    def append(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> ResultFn:
        """Append a stream to the output folder ``name``, exactly once."""
        path = self.workspace.output(name)
        writer = df.writeStream.format(file_format)
        self._start(name, writer.options(path=path, **get_write_options(file_format)))
        return partial(read_export, self.workspace.spark, path, df.schema, file_format)

    def follow(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet folder written by ``append`` as a stream."""
        return self.workspace.spark.readStream.schema(schema).parquet(
            self.workspace.output(name)
        )

    def publish(self, topic: str, df: DataFrame, key: str) -> ResultFn:
        """Publish a stream to ``topic`` as JSON messages."""
        messages = to_messages(df, key)
        if self.broker:
            self._start(topic, self.broker.writer(messages, topic))
            read_published = partial(self.broker.retained, self.workspace.spark, topic)
        else:
            read_published = self.append(topic, messages)
        return lambda: from_messages(read_published(), df.schema)

    def publish_batch(self, topic: str, df: DataFrame, key: str, batch_id: int) -> None:
        """Publish a single micro-batch to ``topic`` as JSON messages."""
        if self.broker:
            self.broker.send(to_messages(df, key), topic)
        else:
            self._sent(topic).add(to_messages(df, key), batch_id)

    def published_batches(self, topic: str, schema: StructType) -> DataFrame:
        """Read the rows that ``publish_batch`` has published."""
        if self.broker:
            return from_messages(
                self.broker.retained(self.workspace.spark, topic), schema
            )
        return from_messages(self._sent(topic).read("value string"), schema)

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        reused: bool = False,
    ) -> None:
        """Call ``handler(batch_df, batch_id)``, committing progress only after it has returned.

        After a failure the last batch is replayed, so ``handler`` must be idempotent. If ``reused``
        is set, each batch is cached during the call so that it is read and parsed only once.
        """

        def handle_cached(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        self._start(
            name, df.writeStream.foreachBatch(handle_cached if reused else handler)
        )

    def keep_current(self, name: str, agg_df: DataFrame, keys: list[str]) -> ResultFn:
        """Upsert a streaming aggregate into the table ``name``, which is complete after each batch.

        A batch merges only the groups that it changed.
        """
        table = self.workspace.table(name, keys)
        table.create(agg_df.schema)

        def merge_batch(updates_df: DataFrame, batch_id: int) -> None:
            if table.has_run(Run(name, batch_id)):
                # A replayed batch must still be computed for the state store to advance.
                updates_df.write.format("noop").mode("overwrite").save()
            else:
                table.merge(updates_df, Run(name, batch_id))

        self._start(
            name, agg_df.writeStream.outputMode("update").foreachBatch(merge_batch)
        )
        return table.read

    def wait(self) -> None:
        """Block until all queries have ended. If one fails, stop the others and raise its error."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. On restart they resume from their checkpoints."""
        while self.queries:
            self.queries.pop().stop()

    def _sent(self, topic: str) -> BatchFolder:
        return BatchFolder(self.workspace.spark, self.workspace.output(topic))

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            writer.queryName(f"{self.workspace.database.name}.{name}")
            .option("checkpointLocation", self.workspace.path("checkpoints", name))
            .trigger(**trigger)
        )
        with default_settings(self.workspace.spark, _STATE_DEFAULTS):
            self.queries.append(writer.start())
