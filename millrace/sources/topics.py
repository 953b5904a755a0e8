"""Kafka topics and their archive table, ``topic_messages``, which has one row per message.

Live and archived messages share the same columns: ``message_id``, ``topic``, ``arrived_at``,
``message_key``, ``payload`` (text) and ``avro_payload`` (binary).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from millrace.functions.times import ISO_TIMESTAMP_OPTIONS, timestamp_to_ntz
from millrace.sources.fields import WELL_FORMED, Layout
from millrace.sources.json_records import parse_json

ARCHIVE_TABLE = "topic_messages"
ARRIVAL_ORDER = ["arrived_at", "message_id"]

_MAX_PARTITIONS = 1 << 20


@dataclass(frozen=True)
class Topic:
    """A topic and the schema of its JSON payloads."""

    name: str
    layout: Layout = field(default_factory=dict)

    def only(self, *field_names: str) -> Self:
        """Return a copy with the schema pruned to the given fields, to avoid parsing the rest."""
        return replace(self, layout={name: self.layout[name] for name in field_names})

    def messages(self, messages: DataFrame) -> DataFrame:
        """Filter messages to this topic."""
        return messages.filter(F.col("topic") == self.name)

    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse this topic's messages into typed fields, keeping ``payload`` and malformed rows."""
        topic_df = self.messages(messages).select("message_id", "arrived_at", "payload")
        return parse_json(topic_df, "payload", self.layout)

    def records(self, messages: DataFrame) -> DataFrame:
        """Return the typed fields, ID and arrival time of this topic's well-formed messages."""
        return self.parse(messages).filter(WELL_FORMED).drop("payload", WELL_FORMED)


def get_arrival_watermark(batch_df: DataFrame, is_live: bool) -> datetime | None:
    """Return the arrival time up to which a batch is complete, or None if it is empty.

    An archive batch is complete up to its latest arrival. For a live batch, the slowest partition
    sets the watermark. Partitions absent from the batch are treated as idle and do not delay it.
    """
    partition_keys = ["topic", F.col("message_id") % _MAX_PARTITIONS] if is_live else []
    watermarks = batch_df.groupBy(*partition_keys).agg(
        F.max("arrived_at").alias("arrived_at")
    )
    return watermarks.agg(F.min("arrived_at")).first()[0]


def to_messages(df: DataFrame, key_col: str, beside: Sequence[str] = ()) -> DataFrame:
    """Serialize rows to a Kafka ``key`` and JSON ``value``; keep ``beside`` as separate columns."""
    value = F.to_json(F.struct(*df.drop(*beside).columns), ISO_TIMESTAMP_OPTIONS)
    return df.select(
        F.col(key_col).cast("string").alias("key"), value.alias("value"), *beside
    )


def from_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages produced by ``to_messages`` back into rows."""
    row = F.from_json(F.col("value").cast("string"), schema)
    return messages.select(row.alias("row")).select("row.*")


@dataclass(frozen=True)
class Subscription:
    """Topics to read (all if empty), starting offsets if there is no checkpoint, and rate limit."""

    topics: Sequence[str] = ()
    start_from: str = "earliest"
    messages_per_batch: int = 500_000_000

    def __post_init__(self) -> None:
        if self.start_from not in ("earliest", "latest"):
            raise ValueError(
                f"start from 'earliest' or 'latest', not {self.start_from!r}"
            )
        if self.messages_per_batch < 1:
            raise ValueError("a batch must hold at least one message")


@dataclass(frozen=True)
class Broker:
    """A Kafka cluster accessed through Spark's Kafka connector, which must be on the classpath.

    ``options``, such as ``kafka.security.protocol``, are passed to the connector unchanged.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def read(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Stream the subscribed topics. Message IDs are unique per topic and ordered by offset."""
        topic_names = ",".join(subscription.topics)
        records = spark.readStream.format(self.connector).load(
            startingOffsets=subscription.start_from,
            maxOffsetsPerTrigger=subscription.messages_per_batch,
            **(
                {"subscribe": topic_names}
                if topic_names
                else {"subscribePattern": "[^_].*"}
            ),
            **self._connection(),
        )
        return records.select(
            (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias(
                "message_id"
            ),
            "topic",
            timestamp_to_ntz(F.col("timestamp")).alias("arrived_at"),
            F.col("key").cast("string").alias("message_key"),
            F.try_validate_utf8(F.col("value").cast("string")).alias("payload"),
            F.col("value").alias("avro_payload"),
        )

    def retained(self, spark: SparkSession, topic: str) -> DataFrame:
        """Batch-read the records currently retained in a topic."""
        return spark.read.format(self.connector).load(
            subscribe=topic, **self._connection()
        )

    def writer(self, messages: DataFrame, topic: str) -> DataStreamWriter:
        """Return a stream writer that sends ``to_messages`` output to a topic at least once."""
        writer = messages.writeStream.format(self.connector)
        return writer.options(topic=topic, **self._connection())

    def send(self, messages: DataFrame, topic: str) -> None:
        """Send a batch of ``to_messages`` output to a topic with at-least-once delivery."""
        messages.write.save(
            format=self.connector, mode="append", topic=topic, **self._connection()
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}
