"""Daily order files: exactly-once ingestion on arrival, and export of completed orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import BatchFolder
from millrace.functions.numbers import sum_or_zero
from millrace.functions.times import is_in_dates, timestamp_ntz_lit, utc_now
from millrace.plans.ingest.dated import resolve_records_folder
from millrace.session import materialize
from millrace.sinks.exports import (
    overwrite_static_partition,
    overwrite_partitions,
    read_export,
)
from millrace.sources.csv_records import WELL_TYPED
from millrace.sources.feeds import Feed
from millrace.sources.fields import BIGINT, DATE, INT, TEXT
from millrace.sources.landing import LandingFolder, extract_delivered_file_name
from millrace.sources.lines import with_line_index
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

DAILY_ORDERS = Feed(
    "daily_orders",
    "csv",
    {
        "order_id": BIGINT,
        "product": TEXT,
        "quantity": INT,
        "order_status": TEXT,
        "order_date": DATE,
    },
)

LOAD_COUNTS = ["rows_parsed", "rows_loaded", "rows_rejected", "total_quantity"]


def start_order_ingest(landing: LandingFolder, streams: Streams) -> ResultFn:
    """Append each new file's valid records to the landing table, and record the load history.

    The result is that history: parsed, loaded and rejected counts and loaded quantity per file.
    """
    orders = BatchFolder(landing.spark, streams.workspace.output("landed_orders"))
    history = BatchFolder(landing.spark, streams.workspace.output("order_load_history"))
    is_data_row = F.col("line_index") > 0
    is_valid = is_data_row & F.col(WELL_TYPED)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(DAILY_ORDERS.parse(with_line_index(batch_df)).drop("body"))
        orders.add(
            lines.filter(is_valid).select(*DAILY_ORDERS.layout, "file_path"), batch_id
        )
        counts = lines.groupBy("file_path").agg(
            F.count_if(is_data_row).alias("rows_parsed"),
            F.count_if(is_valid).alias("rows_loaded"),
            F.count_if(is_data_row & ~is_valid).alias("rows_rejected"),
            sum_or_zero(F.when(is_valid, F.col("quantity"))).alias("total_quantity"),
        )
        metadata_columns = {
            "file_name": extract_delivered_file_name(F.col("file_path")),
            "loaded_at": timestamp_ntz_lit(utc_now()),
        }
        history.add(counts.withColumns(metadata_columns), batch_id)

    def aggregate_load_history() -> DataFrame:
        history_df = history.read(
            ", ".join(["file_name string", *(f"{n} bigint" for n in LOAD_COUNTS)])
        )
        return history_df.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in LOAD_COUNTS)
        )

    streams.for_each_batch("order_ingest", landing.stream(), process_batch)
    return aggregate_load_history


def order_files_auto_ingest(
    workspace: Workspace, *, interval: str | None = None
) -> DataFrame:
    """Load each order file that reaches the inbox exactly once, and return the load history.

    Processes the available files and stops, or polls for new ones if ``interval`` is set. A record
    is rejected if it doesn't have five CSV fields or if a non-empty field doesn't match its type.
    """
    landing = workspace.landing(DAILY_ORDERS.name)
    return Streams(workspace, interval).run(start_order_ingest, landing)


def completed_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    run_date: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Export the completed orders in a day's files as CSV, overwriting that day's partition.

    Runs for ``run_date`` (yyyymmdd) or for all file dates in one pass, reading from the archive or
    the dated files in ``landing``. Returns the contents of all partitions.
    """
    workspace = workspace or Workspace.fresh(spark)
    day = run_date and date.fromisoformat(run_date)
    output_dir = workspace.output("completed_orders")
    completed = (
        DAILY_ORDERS.read(
            spark, resolve_records_folder(workspace, data_dir, landing, day)
        )
        .filter("order_status = 'Completed'")
        .withColumnRenamed("file_date", "run_date")
    )
    if run_date is None:
        overwrite_partitions(completed, output_dir, ["run_date"], "csv")
    else:
        partition_df = completed.filter(is_in_dates("run_date", [day]))
        overwrite_static_partition(
            partition_df, output_dir, ["run_date"], {"run_date": day}, "csv"
        )
    return read_export(spark, output_dir, completed.schema, "csv")
