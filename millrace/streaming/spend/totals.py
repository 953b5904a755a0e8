"""Spend per user, as running totals and in three-minute event-time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import timestamp_to_ntz, ntz_to_timestamp
from millrace.sources.fields import INT, ISO_TIME, TEXT
from millrace.sources.topics import Topic
from millrace.streaming.jobs import consumes
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

SPEND = Topic("spend", {"user_id": TEXT, "amount": INT, "timestamp": ISO_TIME})

WINDOW = "3 minutes"
ALLOWED_LATENESS = "10 minutes"


def _total_amount() -> Column:
    return F.sum("amount").alias("total_amount")


@consumes(SPEND)
def user_totals(messages: DataFrame, streams: Streams) -> ResultFn:
    """Maintain the ``user_totals`` table."""
    totals = SPEND.records(messages).groupBy("user_id").agg(_total_amount())
    return streams.keep_current("user_totals", totals, ["user_id"])


@consumes(SPEND)
def user_window_totals(messages: DataFrame, streams: Streams) -> ResultFn:
    """Maintain the ``user_window_totals`` table. There is no watermark, so state is unbounded."""
    windows = SPEND.records(messages).groupBy("user_id", F.window("timestamp", WINDOW))
    totals = windows.agg(_total_amount()).selectExpr(
        "user_id",
        "window.start AS window_start",
        "window.end AS window_end",
        "total_amount",
    )
    return streams.keep_current(
        "user_window_totals", totals, ["user_id", "window_start"]
    )


@consumes(SPEND, in_order=True, slice_span=timedelta(days=3))
def closed_user_windows(messages: DataFrame, streams: Streams) -> ResultFn:
    """Append each window to ``closed_user_windows`` when it closes, and evict it from state."""
    totals = (
        SPEND.records(messages)
        .dropna()
        .withColumn("spent_at", ntz_to_timestamp(F.col("timestamp")))
        .withWatermark("spent_at", ALLOWED_LATENESS)
        .groupBy("user_id", F.window("spent_at", WINDOW))
        .agg(F.count("*").alias("message_count"), _total_amount())
    )
    bounds = (
        timestamp_to_ntz(F.col("window")[bound]).alias(f"window_{bound}")
        for bound in ("start", "end")
    )
    closed_windows = totals.select("user_id", *bounds, "message_count", "total_amount")
    return streams.append("closed_user_windows", closed_windows)


def user_totals_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a running total of each user's spend.

    Duplicate and late messages are all counted. Returns the table of totals, which is complete
    after every batch.
    """
    return user_totals.backfill(spark, data_dir, workspace)


def user_window_totals_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Sum each user's spend in three-minute tumbling windows, updating past windows on late data.

    Late messages are never dropped, at the cost of unbounded state. Returns the table of totals,
    which is complete after every batch.
    """
    return user_window_totals.backfill(spark, data_dir, workspace)


def user_window_watermark_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Emit each user's three-minute spend total once, using a ten-minute watermark.

    State stays bounded, but messages behind the watermark may be dropped, and the windows of the
    last ten minutes are still open and not in the result. The archive is replayed in three-day
    slices of arrival time, regardless of how many messages each contains.
    """
    return closed_user_windows.backfill(spark, data_dir, workspace)
