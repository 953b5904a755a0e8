"""Raw message ingestion and traffic metrics for all topics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_or_zero
from millrace.streaming.jobs import consumes
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace


@consumes(slice_span=timedelta(days=3))
def raw_messages(messages: DataFrame, streams: Streams) -> ResultFn:
    """Append every message, unchanged and exactly once, to the ``raw_messages`` sink."""
    return streams.append("raw_messages", messages)


@consumes()
def topic_traffic(messages: DataFrame, streams: Streams) -> ResultFn:
    """Maintain ``topic_traffic``: message count, bytes and latest arrival per topic and day."""
    payload_size = F.coalesce(F.octet_length("avro_payload"), F.octet_length("payload"))
    traffic = messages.groupBy(
        "topic", F.to_date("arrived_at").alias("arrival_date")
    ).agg(
        F.count("*").alias("messages"),
        sum_or_zero(payload_size).alias("payload_bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return streams.keep_current("topic_traffic", traffic, ["topic", "arrival_date"])


def message_ingest_restart(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest all topics into a raw table with exactly-once semantics across restarts.

    The consumer restarts after each three-day slice of arrivals. Returns a summary of the table
    by topic and arrival date, including distinct ID counts to reveal duplicates.
    """
    raw_df = raw_messages.backfill(spark, data_dir, workspace)
    return raw_df.groupBy("topic", F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count("*").alias("messages"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
