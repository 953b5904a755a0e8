"""Decode purchase messages, which are Avro records prefixed with a schema id."""

from pyspark.sql import DataFrame, SparkSession

from millrace.files import BatchFolder
from millrace.session import run_concurrently
from millrace.sources.avro_records import parse_avro
from millrace.sources.topics import Topic
from millrace.streaming.jobs import StreamJob
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

PURCHASES = Topic("purchases")
SCHEMA_ID = 1
PURCHASE_SCHEMA = {
    "type": "record",
    "name": "Purchase",
    "fields": [
        {"name": "invoice", "type": "string"},
        {"name": "stock_code", "type": "string"},
        {"name": "description", "type": ["null", "string"]},
        {"name": "quantity", "type": "int"},
        {"name": "invoice_date", "type": "string"},
        {"name": "price", "type": "double"},
        {"name": "customer_id", "type": "long"},
        {"name": "country", "type": "string"},
    ],
}


def purchase_decoding(
    schema: dict = PURCHASE_SCHEMA, schema_id: int = SCHEMA_ID
) -> StreamJob:
    """Build the streaming job that decodes purchases written with the given Avro schema."""
    prefix = b"\0" + schema_id.to_bytes(4, "big")

    def decode_purchases(messages: DataFrame, streams: Streams) -> ResultFn:
        """Append decoded messages to ``purchases`` and invalid ones to ``purchases_rejected``."""
        spark = messages.sparkSession
        workspace = streams.workspace
        purchases_folder = BatchFolder(spark, workspace.output("purchases"))
        rejects_folder = BatchFolder(spark, workspace.output("purchases_rejected"))
        raw_df = PURCHASES.messages(messages).select("message_id", "avro_payload")
        parsed_df = parse_avro(raw_df, "avro_payload", schema, prefix)

        def select_decoded(df: DataFrame) -> DataFrame:
            return df.filter("record IS NOT NULL").select("message_id", "record.*")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                spark,
                lambda: purchases_folder.add(select_decoded(batch_df), batch_id),
                lambda: rejects_folder.add(
                    batch_df.filter("record IS NULL").drop("record"), batch_id
                ),
            )

        streams.for_each_batch("purchases", parsed_df, write_batch, reused=True)
        return lambda: purchases_folder.read(select_decoded(parsed_df).schema)

    return StreamJob(decode_purchases, [PURCHASES])


def avro_purchases_decode(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    schema: dict = PURCHASE_SCHEMA,
    schema_id: int = SCHEMA_ID,
) -> DataFrame:
    """Decode the binary purchase messages into a table with one column per field.

    A valid message is a zero magic byte, a four-byte ``schema_id``, and exactly one record of the
    Avro ``schema``. Anything else is quarantined without failing the job. Returns the table.
    """
    return purchase_decoding(schema, schema_id).backfill(spark, data_dir, workspace)
