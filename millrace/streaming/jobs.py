"""Run streaming jobs against a live broker or the message archive."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import BatchFolder, Journal
from millrace.functions.times import epoch_micros, timestamp_ntz_lit
from millrace.sources.tables import read_table, stream_table
from millrace.sources.topics import (
    ARCHIVE_TABLE,
    ARRIVAL_ORDER,
    Broker,
    Subscription,
    Topic,
)
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

StartFn = Callable[[DataFrame, Streams], ResultFn]

OUT_OF_ORDER_MESSAGE = "has been archived after messages that arrived later"


@dataclass(frozen=True)
class StreamJob:
    """A ``start(messages, streams)`` function and the topics it consumes (all if empty).

    During a backfill, Spark's checkpoint determines which archive files are new. An ``in_order``
    job requires micro-batches in arrival order: it reads all new files in one batch and fails if
    they contain a message older than one already processed. If ``slice_span`` is set, new messages
    are first staged in arrival-time slices of that duration, and the job restarts for each slice.
    """

    start: StartFn
    topics: Sequence[Topic] = ()
    in_order: bool = False
    slice_span: timedelta | None = None

    @property
    def name(self) -> str:
        """The name used to track the job's progress in a workspace."""
        return self.start.__name__

    def subscription(self, **settings) -> Subscription:
        """Build a subscription to the job's topics."""
        return Subscription([topic.name for topic in self.topics], **settings)

    def run_live(
        self,
        broker: Broker,
        workspace: Workspace,
        subscription: Subscription,
        interval: str | None,
    ) -> DataFrame:
        """Consume a broker's topics every ``interval``, or until caught up; return the result."""
        self._keep_to_source(workspace, "a broker")
        messages = broker.read(workspace.spark, subscription)
        return Streams(workspace, interval, broker).run(self.start, messages)

    def backfill(
        self,
        spark: SparkSession,
        data_dir: str,
        workspace: Workspace | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Process archived messages that are new to the workspace and return the result.

        If ``interval`` is set, keep polling the archive until stopped. Polling is not supported
        for jobs that use ``in_order`` or ``slice_span``.
        """
        workspace = workspace or Workspace.fresh(spark)
        single_batch = self.in_order or self.slice_span is not None
        if interval and single_batch:
            raise ValueError(
                f"{self.name} can follow a broker, but only catch up on the archive"
            )
        self._keep_to_source(
            workspace, "slices" if self.slice_span else "the archive's files"
        )
        messages = stream_table(spark, data_dir, ARCHIVE_TABLE, single_batch)
        with self._order_checked(messages, data_dir, workspace) as validated_df:
            if self.slice_span:
                return self._run_slice_by_slice(
                    validated_df.filter(self._is_own()), workspace
                )
            return Streams(workspace, interval).run(self.start, validated_df)

    def _is_own(self) -> Column:
        return (
            F.col("topic").isin(self.subscription().topics)
            if self.topics
            else F.lit(True)
        )

    @contextmanager
    def _order_checked(
        self, messages: DataFrame, data_dir: str, workspace: Workspace
    ) -> Iterator[DataFrame]:
        """Yield the stream; if ``in_order``, assert messages are past the saved high-water mark."""
        if not self.in_order:
            yield messages
            return
        journal = Journal(workspace.spark, workspace.path("marks", self.name))
        archive_df = read_table(workspace.spark, data_dir, ARCHIVE_TABLE).filter(
            self._is_own()
        )
        latest = (
            archive_df.select(*ARRIVAL_ORDER)
            .orderBy(*map(F.desc, ARRIVAL_ORDER))
            .first()
        )
        if entry := journal.latest():
            high_water_mark = F.struct(
                timestamp_ntz_lit(datetime.fromisoformat(entry["arrived_at"])).alias(
                    "arrived_at"
                ),
                F.lit(entry["message_id"]).cast("long").alias("message_id"),
            )
            is_late = self._is_own() & (F.struct(*ARRIVAL_ORDER) <= high_water_mark)
            error_message = F.format_string(
                f"message %d {OUT_OF_ORDER_MESSAGE}", "message_id"
            )
            messages = messages.filter(F.assert_true(~is_late, error_message).isNull())
        yield messages
        if latest:
            journal.append(
                {
                    "arrived_at": latest.arrived_at.isoformat(),
                    "message_id": latest.message_id,
                }
            )

    def _run_slice_by_slice(
        self, messages: DataFrame, workspace: Workspace
    ) -> DataFrame:
        staging, inbox = (
            BatchFolder(
                workspace.spark, workspace.path("replay", self.name, subdir), "slice"
            )
            for subdir in ("ahead", "inbox")
        )
        span_micros = self.slice_span // timedelta.resolution
        time_bucket = F.floor(epoch_micros(F.col("arrived_at")) / span_micros) + (
            1 << 31
        )

        def stage_slices(batch_df: DataFrame, batch_id: int) -> None:
            staging.add_all(
                batch_df.withColumn("slice", time_bucket + (batch_id << 32))
            )

        def process_inbox() -> DataFrame:
            return Streams.catching_up(workspace).run(
                self.start, inbox.stream(messages.schema)
            )

        staging_runner = Streams.catching_up(workspace)
        staging_runner.for_each_batch(f"{self.name}_slices", messages, stage_slices)
        staging_runner.wait()
        result = None
        for slice_id in staging.numbers():
            inbox.take(staging, slice_id)
            result = process_inbox()
        return process_inbox() if result is None else result

    def _keep_to_source(self, workspace: Workspace, source: str) -> None:
        """Raise if the source has changed, since its messages would be reprocessed as new."""
        journal = Journal(
            workspace.spark, workspace.path("state", f"{self.name}_source")
        )
        entry = journal.latest()
        if entry is None:
            journal.append({"source": source})
        elif entry["source"] != source:
            raise ValueError(
                f"{self.name} reads {entry['source']} in this workspace, not {source}"
            )


def consumes(
    *topics: Topic, in_order: bool = False, slice_span: timedelta | None = None
) -> Callable[[StartFn], StreamJob]:
    """Return a decorator that wraps a ``(messages, streams)`` function in a ``StreamJob``."""
    return lambda start_fn: StreamJob(start_fn, topics, in_order, slice_span)
