"""Publish new payment writes as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.files import BatchFolder
from millrace.sources.incremental import HighWaterMark
from millrace.sources.tables import read_table
from millrace.sources.topics import to_messages
from millrace.workspace import Workspace


def incremental_extract(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """After each batch, publish the payment writes that are newer than the high-water mark.

    Messages are JSON keyed by transaction id. Writes that arrive with a null timestamp, or one at
    or before the high-water mark, are never extracted. Returns the published writes, each with its
    run number and the high-water mark at the start of that run.
    """
    workspace = workspace or Workspace.fresh(spark)
    writes = read_table(spark, data_dir, "wallet_transactions")
    outbox = BatchFolder(spark, workspace.output("payment_messages"), "run_no")

    def publish(new_writes: DataFrame) -> None:
        outbox.add_all(to_messages(new_writes, "transaction_id", beside=["run_no"]))

    watermark_path = workspace.path("marks", "payments")
    HighWaterMark(spark, watermark_path, "transaction_timestamp", "batch_no").extract(
        writes, publish
    )

    payload_schema = StructType(list(writes.schema)).add("mark_before", "timestamp_ntz")
    payload = F.from_json("value", payload_schema)
    messages = outbox.read("value string, run_no int").select(
        "run_no", payload.alias("sent")
    )
    return messages.select(
        "sent.write_id",
        "run_no",
        "sent.mark_before",
        "sent.transaction_id",
        "sent.transaction_timestamp",
        "sent.transaction_status",
    )
